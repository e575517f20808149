"""Spectrum usage profiles of published runs: channels, frequencies, feeds
and districts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import empty_to_null, is_fixed_site
from ..session import bounded_broadcast
from ..sources import tables
from . import records as R
from .holders import PUBLISHED_RUNS_SQL


def _load(spark, data_dir, *names):
    return [tables.load(spark, data_dir, n) for n in names]


def _holders(col: str = "licensee"):
    """Distinct holder names with null counted as one value."""
    return (F.count_distinct(col) + F.max(F.col(col).isNull().cast("int"))).cast("long")


def channel_usage(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Rows, holders and frequency range per channel label in the newest
    published run."""
    recs = R.latest_published_records(assignments, fetch_runs)
    return recs.groupBy("channel").agg(
        F.count(F.lit(1)).alias("rows"), _holders().alias("holders"),
        F.min("frequency").alias("min_frequency"), F.max("frequency").alias("max_frequency"))


def channel_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return channel_usage(*_load(spark, data_dir, "assignments", "fetch_runs"))


CHANNEL_USAGE_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT channel, count(*) AS rows, count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders,
  min(frequency) AS min_frequency, max(frequency) AS max_frequency FROM lastrec GROUP BY channel"""


def frequency_usage(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Rows, licences, holders and fixed sites per frequency in the newest
    published run."""
    recs = R.latest_published_records(assignments, fetch_runs).filter(F.col("frequency").isNotNull())
    site = F.when(is_fixed_site("location"), F.col("location"))
    return recs.groupBy("frequency").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("licence_id").alias("licences"),
        _holders().alias("holders"), F.count_distinct(site).alias("sites"))


def frequency_usage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequency_usage(*_load(spark, data_dir, "assignments", "fetch_runs"))


FREQUENCY_USAGE_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT frequency, count(*) AS rows, count(DISTINCT licence_id) AS licences,
  count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders,
  count(DISTINCT CASE WHEN location <> '' AND location <> 'MOBILE' THEN location END) AS sites
FROM lastrec WHERE frequency IS NOT NULL GROUP BY frequency"""


def co_sited_frequency_groups(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Fixed sites sharing a frequency in the newest published run: per
    (location, frequency) with two or more licences, the licence count, the
    number of licence pairs it implies, and the holders.

    Pairs are counted (n choose 2), never listed, so a crowded site costs one
    aggregate row rather than a quadratic number of output rows.
    """
    recs = R.latest_published_records(assignments, fetch_runs).filter(
        F.col("licence_id").isNotNull() & F.col("frequency").isNotNull() & is_fixed_site("location"))
    per = recs.groupBy("location", "frequency").agg(
        F.count_distinct("licence_id").alias("licences"), _holders().alias("holders"))
    n = F.col("licences")
    return per.filter(n >= 2).select("location", "frequency", "licences",
                                     (n * (n - 1) / 2).cast("long").alias("pairs"), "holders")


def co_sited_frequency_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return co_sited_frequency_groups(*_load(spark, data_dir, "assignments", "fetch_runs"))


CO_SITED_FREQUENCY_GROUPS_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT location, frequency, count(DISTINCT licence_id) AS licences,
  CAST(count(DISTINCT licence_id) * (count(DISTINCT licence_id) - 1) / 2 AS BIGINT) AS pairs,
  count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders
FROM lastrec WHERE licence_id IS NOT NULL AND frequency IS NOT NULL AND location <> '' AND location <> 'MOBILE'
GROUP BY 1, 2 HAVING count(DISTINCT licence_id) >= 2"""


def feed_summary(assignments: DataFrame, feeds: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Pages, records, holders and mobile share per (published run, feed)."""
    recs = R.published_records(assignments, fetch_runs)
    per = recs.groupBy("run_id", "feed_id").agg(
        F.count_distinct("page").alias("pages"), F.count(F.lit(1)).alias("records"),
        _holders().alias("holders"), F.count(F.when(F.col("location") == "MOBILE", 1)).alias("mobile"))
    out = per.join(bounded_broadcast(feeds.select("feed_id", "district")), "feed_id", "left")
    return out.select("run_id", "feed_id", "district", "pages", "records", "holders",
                      (F.col("mobile") / F.col("records")).alias("mobile_share"))


def feed_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_summary(*_load(spark, data_dir, "assignments", "feeds", "fetch_runs"))


FEED_SUMMARY_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT p.run_id, p.feed_id, f.district, count(DISTINCT page) AS pages, count(*) AS records,
  count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders,
  count(*) FILTER (WHERE location = 'MOBILE') / count(*) AS mobile_share
FROM pubrec p LEFT JOIN feeds f ON p.feed_id = f.feed_id GROUP BY p.run_id, p.feed_id, f.district"""


def top_holders_by_district(assignments: DataFrame, feeds: DataFrame, fetch_runs: DataFrame,
                            k: int = 5) -> DataFrame:
    """The ``k`` largest non-mobile holders per district in the newest
    published run; rows of unknown feeds are dropped."""
    recs = R.latest_published_records(assignments, fetch_runs).filter(is_fixed_site("location"))
    joined = recs.join(bounded_broadcast(feeds.select("feed_id", "district")), "feed_id", "inner")
    counted = joined.groupBy("district", empty_to_null("licensee").alias("licensee")).agg(
        F.count(F.lit(1)).alias("assignment_count"))
    order = Window.partitionBy("district").orderBy(F.col("assignment_count").desc(),
                                                   F.col("licensee").asc_nulls_last())
    ranked = counted.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("district", "rank", "licensee", "assignment_count")


def top_holders_by_district_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_holders_by_district(*_load(spark, data_dir, "assignments", "feeds", "fetch_runs"))


TOP_HOLDERS_BY_DISTRICT_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
c AS (SELECT f.district, NULLIF(l.licensee, '') AS licensee, count(*) AS assignment_count
      FROM lastrec l JOIN feeds f ON l.feed_id = f.feed_id
      WHERE l.location <> '' AND l.location <> 'MOBILE' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY district ORDER BY assignment_count DESC, licensee ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT district, rank, licensee, assignment_count FROM r WHERE rank <= 5"""
