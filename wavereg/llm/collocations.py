"""Find collocations: phrases that occur more often than their parts suggest.

Phrases grow by one word at a time.  Each step goes through the texts and counts the
phrases of one length whose two parts, without the last and without the first word,
are frequent.  The last step counts the phrases that are left by their words.

Until then a phrase is a hash, and its count is that of the slot which the hash's first
bits name.  Phrases that share a slot can only look more frequent than they are, never
less, so no frequent phrase is lost.  Tasks send the counts of many slots as one block,
and what tells them which phrases are frequent is a table of bits of a fixed size.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import load, shuffles_released, slices, stored
from .words import mixed

LONGEST = 5
LEAST = 100
SIEVE_BITS = 27
UNKNOWN = "und"
#: A-Z in lower case, tabs as spaces, the marks that end a piece as line ends.
PIECES = bytes(10 if chr(c) in ".,;:!?\n\x0b\x0c\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Hashes are counted in 2 ** 30 slots, those with the same first 9 bits in one block.
SLOT_BITS, BLOCK_BITS = 30, 9
#: Hashes that a task holds before it adds up equal ones.
HELD = 4_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)
#: The bits of a word's first 0 to 8 bytes.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
#: Longer words are hashed one by one.
LONG_WORD = 64


class Words:
    """The words of some texts in order: where they start and end in ``data``, their
    hashes, different for each language, and whether the next word is in the same piece."""

    def __init__(self, texts: list[bytes | None], langs: list[str]):
        texts = [text or b"" for text in texts]
        self.data = b"\n".join([b"", *texts, b"\n" * 8]).translate(PIECES)
        view = np.frombuffer(self.data, np.uint8)
        line_end = view == 10
        gap = line_end | (view == 32)
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.together = ~(line_end[self.ends] | line_end[np.append(self.starts, 1)[1:] - 1][:len(self.ends)])
        wide = np.flatnonzero(self.together[:-1] & (self.starts[1:] - self.ends[:-1] > 2))
        for i in wide.tolist():
            self.together[i] = b"\n" not in self.data[self.ends[i]:self.starts[i + 1]]
        begins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        names, of_text = np.unique(np.array(langs, object), return_inverse=True) if langs else ([], np.zeros(0, int))
        self.langs, self.lang = list(names), np.repeat(of_text, np.diff(np.searchsorted(self.starts, begins)))
        self.hashes = self._hashes()

    def _hashes(self) -> np.ndarray:
        sizes = self.ends - self.starts
        eight = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))  # the eight bytes from each place on
        found = mixed(eight[self.starts] & FIRST_BYTES[np.minimum(sizes, 8)])
        for at in range(8, LONG_WORD, 8):
            longer = np.flatnonzero(sizes > at)
            part = eight[self.starts[longer] + at] & FIRST_BYTES[np.minimum(sizes[longer] - at, 8)]
            found[longer] = mixed(found[longer] * STEP + part)
        for i in np.flatnonzero(sizes > LONG_WORD).tolist():
            found[i] = xxhash.xxh3_64_intdigest(self.data[self.starts[i]:self.ends[i]])
        own = np.array([xxhash.xxh3_64_intdigest(lang.encode()) for lang in self.langs], np.uint64)
        return mixed(found ^ (own[self.lang] + sizes.astype(np.uint64))) | np.uint64(1)

    def phrases(self, i: np.ndarray, length: int) -> list[bytes]:
        """The phrases of ``length`` words that begin with the words ``i``."""
        spans = zip(self.starts[i].tolist(), self.ends[i + length - 1].tolist())
        single = self.ends[i + length - 1] - self.starts[i] == \
            sum((self.ends[i + k] - self.starts[i + k] for k in range(length)), np.full(len(i), length - 1))
        return [self.data[a:b] if plain else b" ".join(self.data[a:b].split()) for (a, b), plain in zip(spans, single.tolist())]


def words_of(batches):
    """The words of the texts in Arrow batches, a few texts at a time."""
    for batch in slices(batches, rows=10_000):
        yield Words(batch.column("text").to_pylist(), batch.column("lang").to_pylist())


def joined(phrases: np.ndarray, together: np.ndarray) -> np.ndarray:
    """The phrases one word longer: one begins where a phrase of this length does and
    the next word, of the same piece, begins another."""
    longer = np.zeros_like(phrases)
    at = np.flatnonzero((phrases[:-1] != 0) & (phrases[1:] != 0) & together[:-1])
    longer[at] = mixed(phrases[at] * STEP + phrases[at + 1]) | np.uint64(1)
    return longer


class Sieve:
    """Tells frequent phrases; sometimes it takes a rare one for frequent."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.shift = np.uint64(65 - (64 * len(bits)).bit_length())

    def keep(self, phrases: np.ndarray) -> np.ndarray:
        slots = phrases >> self.shift
        found = (self.bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1)
        return phrases * found


def frequent(words: Words, sieves: list[Sieve]):
    """For each length that has a sieve, the phrases that begin at each word, or 0."""
    phrases = words.hashes
    for length, sieve in enumerate(sieves, 1):
        phrases = sieve.keep(phrases if length == 1 else joined(phrases, words.together))
        yield phrases


def counted(arrays, least: int):
    """Blocks of slots and their counts for a stream of hashes, equal slots added up
    within every ``HELD`` hashes.  Counts beyond ``least`` need not be told apart."""
    held, size = [], 0

    def blocks():
        slots, n = np.unique(np.concatenate(held), return_counts=True)
        n = np.minimum(n, least).astype("<u4")
        ends = np.searchsorted(slots, np.arange(1, 1 << BLOCK_BITS) << (SLOT_BITS - BLOCK_BITS))
        some = [(block, s.tobytes(), c.tobytes()) for block, (s, c) in enumerate(zip(np.split(slots, ends), np.split(n, ends))) if len(s)]
        return pa.RecordBatch.from_arrays([pa.array([row[0] for row in some], pa.int32()), *(
            pa.array([row[i] for row in some], pa.binary()) for i in (1, 2))], ["block", "slots", "n"])
    for array in arrays:
        held.append((array[array != 0] >> np.uint64(64 - SLOT_BITS)).astype("<u4"))
        size += len(held[-1])
        if size >= HELD:
            yield blocks()
            held, size = [], 0
    if size:
        yield blocks()


def sieve_of(counts: DataFrame, least: int) -> tuple[np.ndarray, bool]:
    """The bits of the slots that are counted ``least`` times, at most 2 ** SIEVE_BITS
    of them whatever the number of phrases, and whether there are any."""
    sieve_bits = SIEVE_BITS

    def add_up(batches):
        current, first = None, 0
        for batch in batches:
            found = []
            for block, slots, n in zip(*(column.to_pylist() for column in batch.columns)):
                if block != current:
                    current, first = block, block << (SLOT_BITS - BLOCK_BITS)
                    totals = np.zeros(1 << (SLOT_BITS - BLOCK_BITS), np.int64)
                slots = np.frombuffer(slots, "<u4") - np.uint32(first)
                totals[slots] += np.frombuffer(n, "<u4")
                found.append((slots[totals[slots] >= least].astype(np.int64) + first) >> (SLOT_BITS - sieve_bits))
            places = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
            words, starts = np.unique(places >> 6, return_index=True)
            bits = np.uint64(1) << (places & 63).astype(np.uint64)
            bits = np.bitwise_or.reduceat(bits, starts) if len(bits) else bits
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(bits.view(np.int64))], ["at", "bits"])
    found = counts.repartition("block").sortWithinPartitions("block").mapInArrow(add_up, "at long, bits long") \
        .groupBy("at").agg(F.bit_or("bits").alias("bits"))
    with shuffles_released(counts.sparkSession):
        found = found.toArrow()
    bits = np.zeros(1 << (SIEVE_BITS - 6), np.int64)
    bits[found.column("at").to_numpy()] = found.column("bits").to_numpy()
    return bits.view(np.uint64), found.num_rows > 0


def phrase_counts(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, words, n) of all phrases of up to ``longest`` words with at
    least ``least`` occurrences, and for each lang a row without phrase, of
    0 words, that counts all its words.

    Phrases lie within a piece, occurrences may overlap.  Null texts are empty,
    a null lang is ``und``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("binary").alias("text"))
    sieves = []

    def candidates(batches, shorter):
        """The phrases one word longer than those of the last sieve."""
        shorter = [Sieve(bits.value) for bits in shorter]
        for words in words_of(batches):
            phrases = None
            for phrases in frequent(words, shorter):
                pass
            yield words.hashes if phrases is None else joined(phrases, words.together)
    for _ in range(longest):
        bits, some = sieve_of(texts.mapInArrow(
            lambda batches, shorter=tuple(sieves): counted(candidates(batches, shorter), least), "block int, slots binary, n binary"), least)
        if not some:
            break
        sieves.append(spark.sparkContext.broadcast(bits))

    def count(batches):
        found, size = defaultdict(Counter), 0
        all_sieves = [Sieve(bits.value) for bits in sieves]

        def blocks():
            rows = [(part, lang, length, b"\n".join(phrases), np.array(list(phrases.values()), "<i8").tobytes())
                    for (part, lang, length), phrases in found.items()]
            found.clear()
            kinds = [pa.int32(), pa.string(), pa.int32(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                                              ["part", "lang", "words", "phrases", "n"])
        for words in words_of(batches):
            for lang, n in zip(words.langs, np.bincount(words.lang, minlength=len(words.langs)).tolist()):
                found[0, lang, 0][b""] += n
            for length, phrases in enumerate(frequent(words, all_sieves), 1):
                hashes, first, n = np.unique(phrases, return_index=True, return_counts=True)
                here = hashes != 0
                hashes, first, n = hashes[here], first[here], n[here]
                size += len(first)
                parts = (hashes >> np.uint64(64 - BLOCK_BITS)).tolist()
                for part, lang, phrase, times in zip(parts, words.lang[first].tolist(), words.phrases(first, length), n.tolist()):
                    found[part, words.langs[lang], length][phrase] += times
            if size > HELD // 2:
                yield blocks()
                size = 0
        if found:
            yield blocks()

    def add_up(batches):
        current, totals = None, defaultdict(Counter)

        def rows():
            for (lang, length), phrases in totals.items():
                kept = {phrase: n for phrase, n in phrases.items() if n >= least or not length}
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(kept), pa.string()), pa.array(list(kept), pa.binary()).cast(pa.string()),
                     pa.array([length] * len(kept), pa.int32()), pa.array(kept.values(), pa.int64())], ["lang", "phrase", "words", "n"])
            totals.clear()
        for batch in batches:
            for part, lang, length, phrases, n in zip(*(column.to_pylist() for column in batch.columns)):
                if part != current:
                    yield from rows()
                    current = part
                total = totals[lang, length]
                for phrase, times in zip(phrases.split(b"\n"), np.frombuffer(n, "<i8").tolist()):
                    total[phrase] += times
        yield from rows()
    counts = texts.mapInArrow(count, "part int, lang string, words int, phrases binary, n binary")
    return stored(counts.repartition("part").sortWithinPartitions("part")
                  .mapInArrow(add_up, "lang string, phrase string, words int, n long"), "phrases")


def scored_phrases(counts: DataFrame, percent: int = 100) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of the phrases of two and more words.

    For every cut of a phrase in two, ``a`` times all words is compared with the
    product of both parts' counts; the cut with the lowest score counts, the first
    of equals.  A phrase is left out if a longer one around it has ``percent`` of
    its occurrences: then so has one that is a single word longer.
    """
    words = F.split("phrase", " ")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    def part(start, length):
        return F.array_join(F.slice(words, start, length), " ")
    longer = phrases.filter("words > 2") \
        .select("lang", F.explode(F.array(part(1, F.col("words") - 1), part(2, F.col("words") - 1))).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    kept = phrases.join(longer, ["lang", "phrase"], "left") \
        .filter(F.col("around").isNull() | (100 * F.col("around") < percent * F.col("a")))
    parts = counts.filter("words > 0").select("lang", "phrase", "n")
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))) \
        .withColumn("first", part(F.lit(1), F.col("k"))).withColumn("rest", part(F.col("k") + 1, F.col("words") - F.col("k"))) \
        .join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]) \
        .join(F.broadcast(counts.filter("words = 0").select("lang", "n")), "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * exact["a"] * exact["n"], exact["l"] * exact["r"])
    return cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")) \
        .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_phrases(scored: DataFrame, most: int = 2000) -> DataFrame:
    """The first ``most`` phrases of each lang, with their rank."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading collocations of each language of the stored documents."""
    best = best_phrases(scored_phrases(phrase_counts(load(spark, data_dir, "documents"))))
    return best.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
