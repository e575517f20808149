"""Serving a run page by page, and repeatable samples of a run.

A run is stored once in the order of its pages, in files of bounded size, beside an
index with the ranks that each file holds.  A page is then read from the one or two
files that hold it: a row's rank is its file's first rank plus its place in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir
from ..sources import tables
from . import records as R
from .holders import PUBLISHED_RUNS_SQL

INDEX_SCHEMA = "file string, first long, last long"
ROWS_PER_FILE = 100_000


def _load(spark, data_dir, *names):
    return [tables.load(spark, data_dir, n) for n in names]


def sorted_order() -> list[Column]:
    """Licence ID descending with nulls last, then feed, page and position."""
    return [F.col("licence_id").desc_nulls_last(), F.col("feed_id").asc(),
            F.col("page").asc(), F.col("pos").asc()]


def store_in_order(records: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Store a run's records by licence ID descending (nulls last), then feed, page
    and position, with an index of the files.  The index is written last."""
    spark = records.sparkSession
    records.orderBy(*sorted_order()).write.option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/rows")
    sizes = spark.read.schema(records.schema).parquet(f"{path}/rows").groupBy(F.col("_metadata.file_name").alias("file")) \
        .agg(F.count(F.lit(1)).alias("n"))
    # Files are numbered in the order of the rows, by task and within it.  There is one row here for each file.
    task, number = (F.regexp_extract("file", pattern, 1).cast("int") for pattern in (r"^part-(\d+)-", r"-c(\d+)\."))
    last = F.sum("n").over(Window.orderBy(task, number))
    sizes.select("file", (last - F.col("n") + 1).alias("first"), last.alias("last")).write.parquet(f"{path}/index")


def stored_page(spark: SparkSession, path: str, page: int, page_size: int = 1000) -> DataFrame:
    """Rows ``(page-1)*page_size+1 .. page*page_size`` of a run that
    ``store_in_order`` stored, read from the files that hold them.  A page past
    the end is empty."""
    lo, hi = (page - 1) * page_size + 1, page * page_size
    files = spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index").filter((F.col("first") <= hi) & (F.col("last") >= lo)).collect()
    if not files:
        return spark.createDataFrame([], "licence_id long, licensee string, location string, rank long")
    first = F.create_map(*[F.lit(x) for f in files for x in (f.file, f["first"])])
    rank = first[F.col("_metadata.file_name")] + F.col("_metadata.row_index")
    rows = spark.read.schema("licence_id long, licensee string, location string").parquet(*[f"{path}/rows/{f.file}" for f in files])
    return rows.select("licence_id", "licensee", "location", rank.alias("rank")).filter(F.col("rank").between(lo, hi))


def sorted_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page 1 of the newest published run."""
    a, r = _load(spark, data_dir, "assignments", "fetch_runs")
    path = work_dir(spark, "sorted-run")
    store_in_order(R.latest_published_records(a, r), path)
    return stored_page(spark, path, 1)


SORTED_PAGE_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
o AS (SELECT licence_id, licensee, location,
        row_number() OVER (ORDER BY licence_id DESC NULLS LAST, feed_id, page, pos) AS rank FROM lastrec)
SELECT * FROM o WHERE rank BETWEEN 1 AND 1000"""


_LANDING_KEY = ["run_id", "feed_id", "landed_at", "page", "pos"]
SAMPLE_COLUMNS = ["licence_id", "run_id", "feed_id", "page", "pos", "licensee", "location", "landed_at"]


def sample_records(records: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    The draw for a row is a hash of its landing key, its copy number among
    exact copies, and the seed, so the sample does not depend on how the
    data is partitioned, and exact copies are drawn separately.
    """
    grouped = records.groupBy(*_LANDING_KEY).agg(
        F.count(F.lit(1)).alias("_copies"),
        *[F.any_value(c).alias(c) for c in SAMPLE_COLUMNS if c not in _LANDING_KEY])
    copies = grouped.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    h = F.xxhash64(*[F.col(c) for c in _LANDING_KEY], F.col("_copy"), F.lit(seed))
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    return copies.filter(u < F.lit(fraction)).select(*SAMPLE_COLUMNS)


def sample_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1 % sample of the newest published run with seed 42."""
    a, r = _load(spark, data_dir, "assignments", "fetch_runs")
    return sample_records(R.latest_published_records(a, r), 0.01, 42)
