"""Loading the register's stored tables.

Every job reads its inputs through these functions so that the schema is
fixed (never inferred) and the scan prunes columns and pushes filters into
Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import DUPLICATE_KEYS

FETCH_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("scheduled_at", T.TimestampType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("completed_at", T.TimestampType()),
    T.StructField("trigger", T.StringType()),
    T.StructField("page_size", T.IntegerType()),
    T.StructField("status_filter", T.StringType()),
    T.StructField("txrx_filter", T.StringType()),
])

FEEDS_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("district", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("opened_at", T.TimestampType()),
])

ASSIGNMENTS_SCHEMA = T.StructType([
    T.StructField("licence_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("licence_number", T.LongType()),
    T.StructField("licensee", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("location", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("txrx", T.StringType()),
    T.StructField("suppressed", T.BooleanType()),
    T.StructField("extra", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

PAGE_FETCHES_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

SCHEMAS = {
    "fetch_runs": FETCH_RUNS_SCHEMA,
    "feeds": FEEDS_SCHEMA,
    "assignments": ASSIGNMENTS_SCHEMA,
    "page_fetches": PAGE_FETCHES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    spark.conf.set(DUPLICATE_KEYS, "true")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_back(like: DataFrame, path: str) -> DataFrame:
    """What ``like`` was written to, with its columns; no rows if it had none."""
    return like.sparkSession.read.schema(like.schema).parquet(path).select(like.columns)


def fetch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "fetch_runs")


def feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feeds")


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "assignments")


def page_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "page_fetches")
