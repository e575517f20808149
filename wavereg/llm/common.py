"""Steps that several corpus operators share."""

from __future__ import annotations

import ctypes
import uuid
from contextlib import contextmanager

import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import bounded_broadcast, work_dir

#: Bytes of a table that is sent to all tasks; several may be in use at a time.
SENT_BYTES = 24 << 20


#: Bytes of texts that a task hands to Python at a time.
BATCH_BYTES = 4 << 20


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A stored table.  From now on the session hands its rows to Python tasks in
    batches bounded by bytes: ten thousand rows, its default, may be any size."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffles_released(spark: SparkSession):
    """Within the block, a finished query's shuffle files go at once.

    Otherwise they stay until the driver happens to collect garbage, and jobs of
    many steps fill the executors' disks.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: a lost executor repeats at most the reading, and steps
    that read the table twice see the same rows.
    """
    path = work_dir(df.sparkSession, name)
    with shuffles_released(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with the columns of these names renamed, to make room for new ones.
    The order of columns stays, so ``toDF`` can give them their names back."""
    return df.withColumnsRenamed({name: f"{name} of the row" for name in names})


def with_field(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    """The schema of ``df`` and one more column behind it."""
    return T.StructType([*df.schema.fields, T.StructField(name, kind)])


def lower_ascii(column: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def running_total(df: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to and
    including this one, in ``order``.

    A group may span any number of tasks: rows are range-partitioned by
    (group, order), summed within each range, and each range starts from the
    sum of the ranges before it.
    """
    ranged = stored(df.repartitionByRange(*group, *order).withColumn("_range", F.spark_partition_id()), name)
    keys = [*group, "_range"]
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy(*keys).agg(F.sum(value).alias("_sum")) \
        .select(*keys, F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumn("_inside", F.sum(value).over(inside)).join(offsets, keys) \
        .withColumn(name, F.col("_before") + F.col("_inside")).drop("_range", "_inside", "_before")


def text_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, first_id) for every document whose text equals that of
    another row; ``first_id`` is the smallest doc_id with the text.  Rows with
    the same doc_id have one row here."""
    digests = stored(docs.filter(F.col("text").isNotNull()).select("doc_id", F.md5("text").alias("digest")), "digests")
    repeated = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")) \
        .filter("n > 1").select("digest", "first_id")
    return digests.join(repeated, "digest").groupBy("doc_id").agg(F.min("first_id").alias("first_id"))


def give_back_memory() -> None:
    """Return what earlier tasks of this Python process have freed to the system.

    Spark's Python processes serve one task after the other, and the C library
    would keep the most that any of them has used.
    """
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches, rows: int = 500, size: int = 4 << 20):
    """The rows of Arrow batches, a few at a time: as many as have ``size`` bytes,
    or one longer row.  Texts may be long, and what a task holds of them besides
    the batch should stay small."""
    give_back_memory()
    for batch in batches:
        at = 0
        while at < batch.num_rows:
            part = batch.slice(at, rows)
            while part.num_rows > 1 and part.nbytes > size:
                part = part.slice(0, part.num_rows // 2)
            yield part
            at += part.num_rows


def sent(df: DataFrame) -> DataFrame:
    """``df`` hinted for broadcast if its measured size is within bounds; beyond
    them a join with it shuffles."""
    return bounded_broadcast(df, byte_limit=SENT_BYTES)


def beside(docs: DataFrame, extra: DataFrame, key: str = "doc_id") -> DataFrame:
    """Left join of wide rows with a narrow table that has few rows.

    The narrow side is broadcast while its measured size is within the
    session's bound, so that texts stay in place; beyond it both shuffle.
    """
    return docs.join(sent(extra), key, "left")


def new_file(folder: str, suffix: str):
    """(path, open binary stream) of a new file in ``folder``.

    Every attempt of a task writes a file of its own; only the names that
    Spark's committed output lists count as written.
    """
    fs, at = file_system(folder)
    fs.create_dir(at, recursive=True)
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    return path, fs.open_output_stream(f"{at}/{path.rsplit('/', 1)[1]}", compression=None)


def open_file(path: str):
    fs, at = file_system(path)
    return fs.open_input_file(at)


def file_system(path: str):
    return pafs.FileSystem.from_uri(path)
