"""A manifest of a dataset: Merkle trees with a proof for every row.

The rows of a group are the leaves of its tree, and the groups' roots are the
leaves of one more tree, whose root stands for the dataset.  A node's digest is
that of its children's digests; every ``ARITY`` consecutive nodes have a parent,
the last parent of a level may have fewer.

Every node is labelled with the interval of leaf ranks that it covers.  Trees are
built and searched in buckets of ``LEVELS`` levels, so that no task holds more
than one bucket of one subtree, and a join by interval attaches to each node what
lies above its bucket.  A node's siblings are those whose intervals fill its
parent's interval beside its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import load, running_total, sent, stored

ARITY = 2
LEVELS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def field(value: Column) -> Column:
    """A value as it enters a digest: its length in bytes, a colon and the
    value, or ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def row_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def parents(level: Column) -> Column:
    """The next level above one level of a subtree."""
    def parent(i: Column) -> Column:
        run = F.slice(level, i * ARITY + 1, ARITY)
        return F.struct(run[0]["lo"].alias("lo"), F.element_at(run, -1)["hi"].alias("hi"),
                        F.sha2(F.array_join(run["digest"], ""), 256).alias("digest"))
    return F.transform(F.sequence(F.lit(0), F.ceil(F.size(level) / ARITY).cast("int") - 1), parent)


def siblings(levels: Column, height: Column, node: Column, place: Column) -> Column:
    """For each level below the subtree's top, the digests that fill the
    parent's interval before and behind the node's own."""
    def step(level: Column) -> Column:
        width = F.pow(F.lit(ARITY), level + 1).cast("int")
        run = F.slice(levels[level], F.floor(place / width).cast("int") * ARITY + 1, ARITY)
        before = F.filter(run, lambda other: other["hi"] <= node["lo"])
        behind = F.filter(run, lambda other: other["lo"] >= node["hi"])
        return F.struct(F.array_join(before["digest"], "").alias("before"), F.array_join(behind["digest"], "").alias("behind"))
    return F.transform(F.slice(F.array(*map(F.lit, range(LEVELS))), 1, height), step)


def with_paths(nodes: DataFrame) -> DataFrame:
    """Add ``path`` and ``top`` to the leaves of trees.

    ``nodes`` has tree, total (leaves of the tree), lo, hi, digest and row, which
    is kept as it is.  ``path`` lists the siblings from the leaf up, ``top`` is the
    tree's root.
    """
    span, done = ARITY ** LEVELS, []
    while True:
        own = F.struct("lo", "hi", "digest", "row")
        subtrees = nodes.groupBy("tree", "total", (F.col("lo") - F.col("lo") % span).alias("first")) \
            .agg(F.array_sort(F.collect_list(own), lambda a, b: (a["lo"] - b["lo"]).cast("int")).alias("nodes"))
        whole = (F.col("first") == 0) & (F.col("total") <= span)
        needed = sum((F.when(F.size("nodes") > ARITY ** i, 1).otherwise(0) for i in range(LEVELS)), F.lit(0))
        bottom = F.transform("nodes", lambda n: F.struct(n["lo"].alias("lo"), n["hi"].alias("hi"), n["digest"].alias("digest")))
        subtrees = subtrees.withColumn("height", F.when(whole, needed).otherwise(LEVELS)) \
            .withColumn("levels", F.aggregate(
                F.slice(F.array(*map(F.lit, range(LEVELS))), 1, F.col("height")), F.array(bottom),
                lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1))))))
        subtrees = stored(subtrees.withColumn("top", F.element_at("levels", -1)[0]), "subtrees")
        done.append(subtrees)
        nodes = subtrees.filter(F.col("total") > span).select(
            "tree", "total", F.col("top.lo").alias("lo"), F.col("top.hi").alias("hi"), F.col("top.digest").alias("digest"),
            F.lit(None).cast("int").alias("row"))
        if nodes.isEmpty():
            break
        span *= ARITY ** LEVELS

    above = None
    for subtrees in reversed(done):
        paths = subtrees.select("tree", "first", "total", F.col("top.digest").alias("top"), F.inline(F.transform(
            "nodes", lambda node, place: F.struct(
                node["lo"].alias("lo"), node["hi"].alias("hi"), node["digest"].alias("digest"), node["row"].alias("row"),
                siblings(F.col("levels"), F.col("height"), node, place).alias("path")))))
        if above is not None:
            upper = above.select("tree", F.col("lo").alias("first"), F.col("path").alias("upper_path"), F.col("top").alias("upper_top"))
            paths = paths.join(sent(upper), ["tree", "first"], "left") \
                .withColumn("path", F.concat("path", F.coalesce("upper_path", F.array().cast(upper.schema["upper_path"].dataType)))) \
                .withColumn("top", F.coalesce("upper_top", "top"))
        above = paths.select("tree", "total", "lo", "hi", "digest", "row", "path", "top")
    return above


def manifest(leaves: DataFrame, order: str, group: str) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to a table of leaves.

    ``leaves`` has ``order``, ``group``, ``leaf`` (the row's digest) and any other
    columns.  A group's leaves ascend by ``order`` (null first; ties by digest),
    the groups by their value in bytes (null first), null being a group.  Rows
    that are equal are leaves of their own.  A table without rows has no root.
    """
    rows = leaves.select(field(F.col(group)).alias("tree"), F.col(order).alias("_order"), F.col("leaf").alias("digest"),
                         F.lit(1).alias("one"), F.struct(*leaves.columns).alias("row"))
    ranked = running_total(stored(rows, "leaves"), ["tree"], ["_order", "digest"], "one", "hi")
    counts = ranked.groupBy("tree").agg(F.count(F.lit(1)).alias("total"))
    own = with_paths(ranked.join(sent(counts), "tree").withColumn("lo", F.col("hi") - 1))
    own = stored(own.select("tree", "row", "path", F.col("top").alias("subroot")), "leaf-paths")

    groups = own.groupBy("tree").agg(F.first("subroot").alias("digest"), F.first(f"row.{group}").alias("_group")) \
        .select(F.col("tree").alias("row"), "digest", "_group", F.lit(1).alias("one"))
    groups = running_total(stored(groups, "subroots"), [], ["_group"], "one", "hi")
    upper = with_paths(groups.select(F.lit("").alias("tree"), F.lit(groups.count()).cast("long").alias("total"),
                                     (F.col("hi") - 1).alias("lo"), "hi", "digest", "row"))
    upper = upper.select(F.col("row").alias("tree"), F.col("path").alias("upper_path"), F.col("top").alias("root"))
    return own.join(sent(upper), "tree").select("row.*", "subroot", "root", F.concat("path", "upper_path").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its siblings give."""
    return F.aggregate(path, leaf, lambda digest, at: F.sha2(F.concat(at["before"], digest, at["behind"]), 256))


def path_digest(path: Column) -> Column:
    return F.sha2(F.array_join(F.transform(path, lambda at: F.concat(at["before"], at["behind"])), ""), 256)


def verified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document's proof, and whether it still holds after some
    documents have been tampered with: where 7 divides the crc32 of doc_id,
    n_chars is one larger than in the manifest."""
    docs = load(spark, data_dir, "documents")
    values = {name: F.col(name) for name in FIELDS}
    leaf = row_digest(*values.values())
    changed = row_digest(*(values | {"n_chars": F.col("n_chars") + 1, }).values())
    tampered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(tampered, changed).alias("changed"))
    return manifest(leaves, "doc_id", "lang") \
        .withColumn("folded_root", folded(F.coalesce("changed", "leaf"), F.col("path"))) \
        .select("doc_id", "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
