"""Cheap summaries of published runs with stated error bounds.

* Distinct holders: HyperLogLog++ (``approx_count_distinct``) at 1 % relative
  standard deviation, plus one for the null holder, which HLL ignores.
* Heavy holders: the per-(run, holder) counts come from a partial-then-final
  hash aggregate, one pass over the rows whose map-side state is one counter
  per holder seen in a task.  The counts are exact, which satisfies any
  error bound; the threshold then keeps holders at or above 1 % of the run.
* Holder-size quantiles: ``percentile_approx`` (a Greenwald-Khanna style
  summary) over the per-holder counts with accuracy 10,000, i.e. rank error
  at most 1/10,000 of the holders, and every value is an actual count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables
from . import records as R

QUANTILES = [0.5, 0.9, 0.99]


def _load(spark, data_dir, *names):
    return [tables.load(spark, data_dir, n) for n in names]


def approx_distinct_holders(assignments: DataFrame, fetch_runs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct holder names per published run (null is one name)."""
    recs = R.published_records(assignments, fetch_runs)
    return recs.groupBy("run_id").agg(
        (F.approx_count_distinct("licensee", rsd)
         + F.max(F.col("licensee").isNull().cast("int"))).cast("double").alias("holders_estimate"))


def approx_distinct_holders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_holders(*_load(spark, data_dir, "assignments", "fetch_runs"))


def heavy_holders(assignments: DataFrame, fetch_runs: DataFrame, share: float = 0.01) -> DataFrame:
    """Holders with at least ``share`` of a published run's rows, with counts."""
    recs = R.published_records(assignments, fetch_runs)
    counts = recs.groupBy("run_id", "licensee").agg(F.count(F.lit(1)).alias("count_estimate"))
    totals = counts.groupBy("run_id").agg(F.sum("count_estimate").alias("n"))
    joined = counts.join(totals, "run_id")
    return joined.filter(F.col("count_estimate") >= F.col("n") * F.lit(share)).select(
        "run_id", "licensee", "count_estimate")


def approx_heavy_holders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_holders(*_load(spark, data_dir, "assignments", "fetch_runs"))


def holder_size_quantiles(assignments: DataFrame, fetch_runs: DataFrame,
                          quantiles: list[float] = QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Quantiles of rows per holder in each published run."""
    recs = R.published_records(assignments, fetch_runs)
    counts = recs.groupBy("run_id", "licensee").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("run_id").agg(
        F.percentile_approx("n", quantiles, accuracy).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("q"), F.col("v").alias("value"))
    return per.select("run_id", F.explode(pairs).alias("p")).select(
        "run_id", F.col("p.q").cast("double").alias("q"), F.col("p.value").cast("long").alias("value"))


def approx_holder_size_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_size_quantiles(*_load(spark, data_dir, "assignments", "fetch_runs"))
