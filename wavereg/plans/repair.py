"""The history of published runs without the gaps and repeats that paging leaves.

The register shifts while it is fetched page by page, so a run may hold a licence
twice or miss one.  Counted as they are, such runs show licences that leave and come
back.  A repaired run holds each licence once, and those that it misses although the
published runs just before and after hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import records as R
from ..operators.holders import PUBLISHED_RUNS_SQL
from ..session import work_dir
from ..sources import tables


def repaired_runs(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """The records of all repaired runs, with ``restored`` and ``dropped``.

    Of a licence's rows in a run the one with the smallest (feed, page, position)
    counts; ``dropped`` is the number of the others.  A restored licence has the row
    of the run before, but for its ``run_id``.  Both steps group by licence, so the
    records are shuffled once.
    """
    place = ["feed_id", "page", "pos"]
    rest = [c for c in assignments.columns if c not in ("run_id", "licence_id", *place)]
    runs = R.published_runs(assignments, fetch_runs)
    rows = R.attach_runs(assignments, runs, ["seq", "next_run_id"]).filter("licence_id is not null").repartition("licence_id")
    held = rows.groupBy("licence_id", "run_id", "seq", "next_run_id").agg(
        F.min(F.struct(*place, *rest)).alias("row"), (F.count(F.lit(1)) - 1).alias("dropped"))
    next_seq = F.lead("seq").over(Window.partitionBy("licence_id").orderBy("seq"))
    own = F.struct("run_id", F.lit(False).alias("restored"), "dropped")
    missed = F.struct(F.col("next_run_id").alias("run_id"), F.lit(True).alias("restored"), F.lit(0).cast("long").alias("dropped"))
    repaired = held.withColumn("next_seq", next_seq).select("licence_id", "row", F.explode(
        F.when(F.col("next_seq") == F.col("seq") + 2, F.array(own, missed)).otherwise(F.array(own))).alias("run"))
    return repaired.select("licence_id", "run.*", "row.*").select(*assignments.columns, "restored", "dropped")


def store_repaired_runs(assignments: DataFrame, fetch_runs: DataFrame, path: str) -> DataFrame:
    """Write the repaired runs to ``path``, partitioned by run, and return them read
    back.  Each task writes a range of licences of few runs, so files stay few."""
    rows = repaired_runs(assignments, fetch_runs)
    rows.repartitionByRange("run_id", "licence_id").write.partitionBy("run_id").parquet(path)
    return tables.read_back(rows, path)


def repaired_register_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the repaired history of all published runs and returns its main columns."""
    stored = store_repaired_runs(tables.assignments(spark, data_dir), tables.fetch_runs(spark, data_dir), work_dir(spark, "repaired-history"))
    return stored.select("run_id", "licence_id", "restored", "dropped", "licensee", "frequency", "location", "status")


REPAIRED_REGISTER_HISTORY_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
n AS (SELECT *, row_number() OVER (PARTITION BY run_id, licence_id ORDER BY feed_id, page, pos) AS nth,
             count(*) OVER (PARTITION BY run_id, licence_id) AS n FROM pubrec WHERE licence_id IS NOT NULL),
h AS (SELECT * FROM n WHERE nth = 1)
SELECT run_id, licence_id, false AS restored, n - 1 AS dropped, licensee, frequency, location, status FROM h
UNION ALL
SELECT m.run_id, a.licence_id, true, 0, a.licensee, a.frequency, a.location, a.status
FROM pub m JOIN h a ON a.seq = m.seq - 1 JOIN h c ON c.seq = m.seq + 1 AND c.licence_id = a.licence_id
WHERE NOT EXISTS (SELECT 1 FROM h b WHERE b.seq = m.seq AND b.licence_id = a.licence_id)"""
