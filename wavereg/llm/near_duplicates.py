"""Group documents whose sets of word shingles are nearly equal.

Every document gets a SetSketch: 112 registers, each the smallest of its
shingles' hashes under one function, kept as the exponent of that minimum in
base 1.001.  Sketches of sets merge by the larger register, and the more two
sets share, the more registers agree.

1. Bands of four registers are bucket keys; documents with 80 % of their
   shingles in common miss each other in all 28 bands once in some million
   cases.
2. Within a bucket only a few leaders meet the other documents, never all
   pairs.  A document that has led is done, and so are buckets whose documents
   are in one group.  Where that leaves open questions, mostly among documents
   with a common passage, their rarest shingles become the bucket keys: sets
   that are similar enough share one of these, however common the rest is.
3. From the registers of a pair and the sizes of its sets follows the
   likelihood of every similarity; pairs that can't reach the threshold go.
4. The others are confirmed on the full sets of shingles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.graph import connected_components
from .common import beside, load, sent, shuffles_released, slices, stored, text_copies
from .words import WordHashes, mixed, spaced_words

BAND, BANDS = 4, 28
BASE, RATE = 1.001, 20.0
FACTORS = mixed(np.arange(1, BAND * BANDS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
#: Pairs whose best likelihood is e**12 times that of the threshold can't reach it.
DOUBT = 12.0
PARTNERS = 1000
#: Shingles are counted in so many slots to tell common ones from rare ones.
SLOTS = 1 << 20


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` lower-cased words; of
    all words as one shingle if there are fewer."""
    words = hashes.of(spaced_words(text, lower=True))
    n = len(words)
    if not n:
        return words
    h = np.zeros(max(1, n - size + 1), np.uint64)
    for i in range(min(size, n)):
        h = mixed(h + words[i:i + len(h)] + np.uint64(i + 1))
    return np.unique(h)


def registers(sets: np.ndarray) -> np.ndarray:
    """The SetSketch of one set of hashes."""
    least, short = np.full(len(FACTORS), 2**32 - 1, np.uint32), (sets >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(least, (short[i:i + 512, None] * FACTORS).min(0), out=least)
    share = (least + 0.5) / 2.0**32
    exponential = np.maximum(-np.log1p(-np.minimum(share, 1 - 1e-16)) / RATE, 1e-300)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype("<u2")


def may_reach(threshold: float, size_a, size_b, above, below, equal) -> np.ndarray:
    """Whether pairs may be as similar as ``threshold``, from the sizes of their
    sets and the numbers of registers of the first that are above, below and
    equal to the second's."""
    a, b = size_a / (size_a + size_b), size_b / (size_a + size_b)
    most = np.minimum(a / b, b / a)
    j = np.linspace(0, 1, 101)[:, None] * most

    def chance(x):
        return np.clip(-np.log1p(-np.maximum(x, 0) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)
    up, down = chance(a - b * j), chance(b - a * j)
    likelihood = above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-9, 1))
    # The grid's steps are a hundredth; the nearest one below counts too.
    near = np.where(j >= threshold - 0.01, likelihood, -np.inf).max(0)
    return (most >= threshold - 1e-12) & (near >= likelihood.max(0) - DOUBT)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, registers) of all documents."""
    def sketch(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            out = []
            for text in batch.column("text").to_pylist():
                s = shingles(text, size, hashes)
                out.append((len(s), registers(s).tobytes() if len(s) else None))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([x[0] for x in out], pa.int64()),
                                              pa.array([x[1] for x in out], pa.binary())], ["doc_id", "n_shingles", "registers"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(sketch, f"doc_id {kind}, n_shingles long, registers binary")


def _likely(pairs: DataFrame, sketched: DataFrame, threshold: float) -> DataFrame:
    """The (a, b) pairs that may reach the threshold."""
    def judge(batches):
        for batch in slices(batches):
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(batch.num_rows, -1) for c in ("ra", "rb"))
            keep = may_reach(threshold, batch.column("na").to_numpy(), batch.column("nb").to_numpy(),
                             (a > b).sum(1), (a < b).sum(1), (a == b).sum(1))
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    first = sketched.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("na"), F.col("registers").alias("ra"))
    second = sketched.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("nb"), F.col("registers").alias("rb"))
    both = second.join(first.join(sent(pairs), "a"), "b")
    kind = sketched.schema["doc_id"].dataType.simpleString()
    return both.select("a", "b", "na", "nb", "ra", "rb").mapInArrow(judge, f"a {kind}, b {kind}")


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The (a, b) pairs whose full sets are similar enough.

    The texts of a leader's partners are sent to where the leader's is, in
    parts of about PARTNERS documents.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / PARTNERS).alias("parts"))
    parted = pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"))
    leaders = parts.select("a", F.lit(None).cast(pairs.schema["b"].dataType).alias("b"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    wanted = parted.unionByName(leaders).withColumn("doc_id", F.coalesce("b", "a"))
    texts = docs.select("doc_id", "text").join(sent(wanted), "doc_id") \
        .repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())

    def compare(batches):
        hashes, leader = WordHashes(), None
        for batch in slices(batches):
            keep = []
            for b, text in zip(batch.column("b").to_pylist(), batch.column("text").to_pylist()):
                s = shingles(text, size, hashes)
                if b is None:
                    leader = s
                    keep.append(False)
                    continue
                at = np.minimum(np.searchsorted(leader, s), len(leader) - 1)
                shared = int((leader[at] == s).sum())
                keep.append(100 * shared >= percent * (len(s) + len(leader) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.select("a", "b", "text").mapInArrow(compare, f"a {kind}, b {kind}")


def _commonness(texts: DataFrame, size: int) -> np.ndarray:
    """For each slot of shingles, how often they occur: steps of half a power of two."""
    def count(batches):
        hashes, counts = WordHashes(), np.zeros(SLOTS, np.int64)
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                np.add.at(counts, shingles(text, size, hashes) % np.uint64(SLOTS), 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(counts[slots])], ["slot", "n"])
    counted = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")) \
        .filter("n > 1").select(F.col("slot").cast("int").alias("slot"), F.round(2 * F.log2("n")).cast("byte").alias("step")).toArrow()
    steps = np.zeros(SLOTS, np.uint8)
    steps[counted.column("slot").to_numpy()] = counted.column("step").to_numpy()
    return steps


def _by_rare_shingles(docs: DataFrame, open_ids: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, size, place, bucket) with each document's rarest shingles as
    buckets, in their order.

    Sets with ``percent`` % of their union in common differ in fewer shingles
    than are taken of each, so in any order that holds for all documents the
    first ones taken of both have one in common.
    """
    texts = stored(docs.select("doc_id", "text").join(sent(open_ids), "doc_id", "left_semi"), "open-texts")
    steps = _commonness(texts, size)

    def rarest(batches):
        hashes = WordHashes()
        for batch in slices(batches):
            out, sizes = [], []
            for text in batch.column("text").to_pylist():
                s = shingles(text, size, hashes)
                order = np.lexsort((s, steps[s % np.uint64(SLOTS)]))
                out.append(s[order[:len(s) + 1 - -(-percent * len(s) // 100)]].view(np.int64))
                sizes.append(len(s))
            taken = [len(x) for x in out]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(out)), taken))), pa.array(np.repeat(sizes, taken)),
                 pa.array(np.concatenate([np.arange(n) for n in taken])), pa.array(np.concatenate(out))], ["doc_id", "size", "place", "bucket"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(rarest, f"doc_id {kind}, size long, place long, bucket long")


def _shared(members: DataFrame) -> DataFrame:
    """The rows of buckets with several documents."""
    members = stored(members, "members")
    several = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return stored(members.join(several, "bucket"), "buckets")


def similar_groups(docs: DataFrame, sketched: DataFrame, size: int, percent: int) -> DataFrame | None:
    """(node, component) of all documents linked to another one, or None."""
    keys = F.xxhash64("i", F.expr(f"substring(registers, {2 * BAND} * i + 1, {2 * BAND})"))
    members = sketched.filter("registers is not null and doc_id is not null") \
        .select("doc_id", "n_shingles", "registers", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("i")) \
        .select("doc_id", F.col("n_shingles").alias("size"), F.lit(0).cast("long").alias("place"), keys.alias("bucket"))
    members = _shared(members)
    groups, leaders, rare = None, 1, False
    while True:
        if groups is None:
            placed = members.withColumns({"component": F.lit(None).cast(members.schema["doc_id"].dataType), "documents": F.lit(None).cast("long")})
        else:
            sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("documents"))
            placed = beside(members, groups.join(sizes, "component").withColumnRenamed("node", "doc_id"))
        placed = placed.withColumns({"component": F.coalesce("component", "doc_id"), "documents": F.coalesce("documents", F.lit(1))})
        undecided = placed.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y")) \
            .filter("x < y").select("bucket")
        placed = stored(placed.join(undecided, "bucket"), "undecided")
        if placed.isEmpty():
            return groups
        if leaders > 1 and not rare:
            members, rare = _shared(_by_rare_shingles(docs, placed.select("doc_id").distinct(), size, percent)), True
            continue
        # Documents of small groups lead first: once they have, the largest group of
        # a bucket has met all others.  Only documents among the first of all their
        # buckets lead, and they do so in all of them, so a bucket has few leaders
        # and no pair meets twice.
        order = Window.partitionBy("bucket").orderBy("documents", "component", "doc_id")
        first = placed.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= leaders) \
            .groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
        everywhere = placed.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n"))
        leading = stored(first.join(everywhere, ["doc_id", "n"]).select("doc_id", F.lit(True).alias("leads")), "leaders")
        placed = beside(placed, leading)
        led = placed.filter("leads").select("bucket", F.col("doc_id").alias("leader"), F.col("component").alias("led"),
                                            F.col("size").alias("led_size"), F.col("place").alias("led_place"))
        # All that two sets share comes at or after the places of the first shingle they share.
        pairs = placed.join(led, "bucket").filter("component != led and (leads is null or leader < doc_id)") \
            .filter(F.least(F.col("size") - F.col("place"), F.col("led_size") - F.col("led_place")) * (100 + percent)
                    >= (F.col("size") + F.col("led_size")) * percent) \
            .select(F.col("leader").alias("a"), F.col("doc_id").alias("b")).distinct()
        likely = stored(_likely(stored(pairs, "pairs"), sketched, percent / 100), "likely")
        new = stored(_confirmed(likely, docs, size, percent).select(F.col("a").alias("src"), F.col("b").alias("dst")), "links")
        if not new.isEmpty():
            if groups is not None:  # they stand for all earlier links
                new = new.unionByName(groups.select(F.col("component").alias("src"), F.col("node").alias("dst")))
            with shuffles_released(docs.sparkSession):
                groups = stored(connected_components(new), "groups")
        members = placed.filter("leads is null").select("doc_id", "size", "place", "bucket")
        # Documents that are not similar all have to lead, so small steps only add rounds.
        leaders *= 100 if rare else 30


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents are linked when their sets of ``size``-word shingles have at least
    ``percent`` % of their union in common.  ``component_id`` is the smallest
    doc_id that links lead to, and ``kept`` marks that document.  Documents
    without words have no shingles and no links.  doc_id names a document; rows
    without one are groups of their own, with a null component, and kept.
    """
    copies = text_copies(docs)
    sketched = stored(beside(sketches(docs, size), copies), "sketches")
    single = sketched.filter("first_id is null or first_id = doc_id").drop("first_id")
    groups = similar_groups(docs, single, size, percent)
    own = F.when(F.col("n_shingles") > 0, F.coalesce("first_id", "doc_id")).otherwise(F.col("doc_id"))
    out = sketched.select("doc_id", "n_shingles", own.alias("node"))
    out = out.withColumn("component", F.lit(None).cast("long")) if groups is None else beside(out, groups, "node")
    component = F.coalesce("component", "node")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept"))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every stored document, by four-word shingles."""
    return near_duplicates(load(spark, data_dir, "documents"), size=4)


def one_of_each_group(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller doc_id."""
    others = near_duplicates(docs, size, percent).filter(~F.col("kept")).select("doc_id")
    return docs.join(sent(others), "doc_id", "left_anti").select(docs.columns)
