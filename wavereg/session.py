"""Session defaults and the shared folder that jobs write into."""

from __future__ import annotations

import contextvars
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A broadcast side must stay below this many rows and this many bytes (text
# measured, other fields counted at 8 bytes, nested ones at 64); above
# either the join falls back to a shuffle.  One row per run or per landing
# is far below both.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024

# JSON objects may repeat a key; the last one counts, as most parsers have it.
DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def build_session(master: str = "local[*]", app_name: str = "wavereg",
                  shuffle_partitions: int = 8, driver_memory: str = "4g") -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones (one holder carries a tenth of all rows).  Times are UTC.  In local
    mode the driver is the only JVM, so it gets ``driver_memory``.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config(DUPLICATE_KEYS, "true")
    )
    if master.startswith("local"):
        builder = builder.config("spark.driver.memory", driver_memory)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    It is the folder that ``spark.checkpoint.dir`` names.  Only a local-mode
    session without that setting gets a fresh folder of its own; a cluster
    session must name one.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(named or tempfile.mkdtemp(prefix="wavereg-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run of one job, inside the shared
    folder.  The first writer creates it."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


_HELD: contextvars.ContextVar[list | None] = contextvars.ContextVar("held_key_tables", default=None)


@contextmanager
def released_key_tables():
    """Release, at the end of the block, every key table that
    ``bounded_broadcast`` cached inside it.

    Streaming jobs run their batch functions for as long as the stream
    lives; without this each batch would leave its small cached tables
    behind.
    """
    held: list = []
    token = _HELD.set(held)
    try:
        yield
    finally:
        _HELD.reset(token)
        for df in held:
            df.unpersist()


def kept(df: DataFrame) -> DataFrame:
    """``df`` cached, until the end of the ``released_key_tables`` block if there
    is one."""
    held = _HELD.get()
    if held is not None:
        held.append(df)
    return df.cache()


def bounded_broadcast(df: DataFrame, limit: int | None = None, byte_limit: int | None = None) -> DataFrame:
    """Hint ``df`` for broadcast only after measuring it below ``limit`` rows
    and ``byte_limit`` bytes (without them, the module's limits).

    ``df`` is an aggregate that is small by construction (one row per run,
    landing or page).  It is cached so the measurement and the join share
    one evaluation.  Above either limit the plain DataFrame is returned and
    the join shuffles instead.
    """
    cached = kept(df)
    fixed = 0
    text = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            text.append(F.coalesce(F.sum(F.octet_length(field.name)), F.lit(0)))
        elif isinstance(field.dataType, (T.StructType, T.ArrayType, T.MapType)):
            fixed += 64
        else:
            fixed += 8
    size = sum(text, F.lit(0)) + F.count(F.lit(1)) * F.lit(fixed + 8 * len(text))
    rows, nbytes = cached.agg(F.count(F.lit(1)), size).first()
    if rows <= (limit or BROADCAST_ROW_LIMIT) and nbytes <= (byte_limit or BROADCAST_BYTE_LIMIT):
        return F.broadcast(cached)
    return cached
