"""Sinks of the published outputs, each with the reader that proves it.

* Silver CSV: header, every field quoted with inner quotes doubled, null
  (like ``''``) as an empty quoted field, leading and trailing spaces kept.
  Read back as text with empty fields as null.
* Silver JSON: JSON Lines, one object per record with the nine published
  keys (nulls written) plus every key of ``extra``.
* Licences table: a catalog table at a given path, wholly replaced on each
  load.
* Summary: one JSON object per run; leaderboard: a ranked CSV per run.

Writers partition by run where a job publishes several runs, so a replayed
run overwrites only its own partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.extra import parse_object
from ..functions.text import SILVER_COLUMNS

SILVER_NAMES = [out for out, _ in SILVER_COLUMNS]
SILVER_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SILVER_NAMES])
# Item keys of the published JSON, in export order.
JSON_KEYS = ["licenceID", "licenceNumber", "licensee", "channel", "frequency", "location",
             "status", "txrx", "suppressed"]

CSV_WRITE = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "nullValue": "", "emptyValue": ""}
CSV_READ = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _writer(df: DataFrame, partition_by: list[str] | None):
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    return w.partitionBy(*partition_by) if partition_by else w


def export_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write text columns as CSV with a header."""
    _writer(df, partition_by).options(**CSV_WRITE).csv(path)


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType = SILVER_TEXT_SCHEMA) -> DataFrame:
    """Read an export back with every column as text; empty fields are null."""
    df = spark.read.schema(schema).options(**CSV_READ).csv(path)
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in schema.fieldNames()])


def record_json(fields: list[tuple[str, Column]], extra: Column) -> Column:
    """JSON text of one record: the named fields (nulls written as null)
    followed by every key of the ``extra`` object text, on one line.  Of a key
    that ``extra`` repeats, the last value is kept."""
    base = F.to_json(F.struct(*[c.alias(k) for k, c in fields]), {"ignoreNullFields": "false"})
    inner = F.regexp_extract(F.to_json(parse_object(extra)), r"(?s)^\{(.*)\}$", 1)
    head = base.substr(F.lit(1), F.length(base) - 1)
    return F.concat(F.concat_ws(",", head, F.nullif(inner, F.lit(""))), F.lit("}"))


def export_json_lines(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a DataFrame with a single ``value`` column of JSON text (plus
    partition columns) as JSON Lines."""
    _writer(df, partition_by).text(path)


def read_json_objects(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines read back as ``map<string, variant>`` per object."""
    text = spark.read.text(path)
    return text.select(F.from_json("value", "map<string,variant>").alias("obj"), *[
        c for c in text.columns if c != "value"])


def replace_table(df: DataFrame, name: str, path: str) -> DataFrame:
    """Create or wholly replace catalog table ``name``, stored below ``path``.

    The rows go to a new folder.  Once all are there the table is pointed to it,
    so a write that stops halfway leaves the table as it was.  Earlier folders
    stay for those who are reading them.
    """
    spark = df.sparkSession
    folder = f"{path.rstrip('/')}/{uuid.uuid4().hex}"
    df.write.parquet(folder)
    if spark.catalog.tableExists(name) and spark.table(name).schema == _nullable(df.schema):
        spark.sql(f"ALTER TABLE `{name}` SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS `{name}`")
        spark.catalog.createTable(name, folder, "parquet", _nullable(df.schema))
    return spark.table(name)


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType) for f in schema])


def export_summary(summary: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """One JSON object per row, null fields written."""
    _writer(summary, partition_by).option("ignoreNullFields", "false").json(path)


def export_leaderboard(board: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Leaderboard rows in rank order as CSV with a header.

    The board has at most ``k`` rows per run, so it is gathered into one
    sorted file per run.
    """
    ordered = board.repartition(1).sortWithinPartitions(*(partition_by or []), "rank")
    cols = [c for c in ordered.columns if c != "rank"]
    export_csv(ordered.select(*cols), path, partition_by)
