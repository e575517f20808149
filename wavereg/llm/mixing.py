"""Mix sources of documents to target weights.

Weighted fair queueing: the documents of a source stand in a shuffled but
repeatable order, one pass after another.  A document's virtual finish time is
the number of the source's words up to its end divided by the source's target.
All sources' documents are then sorted by finish time and cut where the total
budget is used up, so every prefix of the mix has the wanted shares too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import load, running_total, sent, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = 1.5, passes: int = 2) -> DataFrame:
    """(source_no, source, source_size, target) from (source, size) rows.

    Sources take ``weights`` in turn in code point order, null last, and share
    ``share`` times all words.  No target exceeds ``passes`` times the words of
    its source: what is above goes to the others by weight.  The table has one
    row for each source.
    """
    by_name, all_sources = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    s = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("source_no", F.row_number().over(by_name))
    s = s.withColumns({"weight": F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") - 1) % len(weights) + 1),
                       "most": F.col("source_size") * F.lit(float(passes)),
                       "budget": F.sum("source_size").over(all_sources) * F.lit(float(share))})
    # Sources reach their limit in the order of limit / weight.  The first that
    # doesn't, sharing what the ones before it left, sets the level for the rest.
    full = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    s = s.withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(full.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
                     / F.sum("weight").over(full.rowsBetween(0, Window.unboundedFollowing)))
    s = s.withColumn("shared", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"),
                                            F.struct(F.col("most") / F.col("weight"), "source_no", "level"))).over(all_sources)["level"])
    return s.select("source_no", "source", "source_size",
                    F.least("most", F.coalesce(F.col("shared") * F.col("weight"), "most")).alias("target"))


def mix_sources(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, passes: int = 2, seed: int = 7) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies): how often the mix
    takes each document.

    ``size`` counts the words of the whole text, 0 for null.  A document is
    taken at most ``passes`` times; rows that agree in doc_id, source and size
    are taken together and give one row.  Documents without words are never
    taken.  The same input gives the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size")).groupBy("doc_id", "source", "size") \
        .agg(F.count(F.lit(1)).alias("rows")).withColumn("words", F.col("size") * F.col("rows"))
    rows = stored(rows, "sizes")  # Several steps read the sizes; the texts are read once.
    targets = source_targets(rows.select("source", F.col("words").alias("size")), weights, share, passes)
    targets = sent(targets.withColumnRenamed("source", "of"))
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("of") \
        .withColumn("turn", F.xxhash64("doc_id", F.lit(seed)))
    queued = running_total(rows, ["source_no"], ["turn", "doc_id", "size"], "words", "queued")
    finish = (F.col("pass") * F.col("source_size") + F.col("queued")) / F.col("target")
    entries = queued.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1)))) \
        .withColumn("finish", F.when(F.col("target") > 0, finish))
    served = running_total(entries.filter("finish is not null"), [], ["finish", "source_no", "doc_id", "size"], "words", "served")
    budget = (targets.agg(F.sum("source_size")).first()[0] or 0) * share
    taken = served.filter((F.col("words") > 0) & (F.col("served") <= budget)) \
        .groupBy("doc_id", "source_no", "size").agg(F.count(F.lit(1)).alias("copies"))
    key = ["doc_id", "source_no", "size"]
    named = taken.select(*[F.col(k).alias(f"_{k}") for k in key], "copies")
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in key]
    return rows.join(named, same, "left").select("doc_id", "source", "size", "source_size", "target",
                                                 F.coalesce("copies", F.lit(0)).alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every stored document the mix takes."""
    return mix_sources(load(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def take_mix(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it takes it.
    ``settings`` are those of ``mix_sources``; doc_id names a document."""
    copies = mix_sources(docs, **settings).filter("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    return docs.join(sent(copies), "doc_id") \
        .withColumn("_copies", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int")))).select(docs.columns)
