"""Versioned and current-state licence tables built from published runs.

A licence's attributes in a run come from its row with the smallest
(feed_id, page, pos) in the run's latest landing.  A *version* is a maximal
stretch of consecutive published runs in which the licence is present with
unchanged attributes (null equal to null).

Two ways are provided and agree: a batch rebuild over all runs (gaps and
islands with a window per licence, whose partitions hold at most one row
per run), and an incremental merge of one run into the stored table, which
is what an hourly refresh applies and what the jobs run, run by run.
Merging a run that is already in the table changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import work_dir
from ..sources import tables
from ..sources.ledger import Ledger
from . import records as R
from .changes import FIRST_ROWS_SQL

ATTRIBUTES = ["licensee", "channel", "frequency", "location", "status", "suppressed"]
VERSION_COLUMNS = ["licence_id", "valid_from_run", "valid_to_run", *ATTRIBUTES, "is_current"]


def _load(spark, data_dir, *names):
    return [tables.load(spark, data_dir, n) for n in names]


def _same_attributes(a: str, b: str) -> Column:
    cond = F.lit(True)
    for c in ATTRIBUTES:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def run_attributes(assignments: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, seq, licence_id, attributes...) for every published run."""
    recs = R.attach_runs(assignments, runs, ["seq"])
    return R.first_row_per_licence(recs.withColumnRenamed("seq", "run_seq"), ["run_seq", *ATTRIBUTES]) \
        .withColumnRenamed("run_seq", "seq")


def licence_versions(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """All versions of every licence over the published runs, in one pass."""
    runs = R.published_runs(assignments, fetch_runs).cache()
    attrs = run_attributes(assignments, runs)
    w = Window.partitionBy("licence_id").orderBy("seq")
    prev = F.lag(F.struct("seq", *ATTRIBUTES)).over(w)
    marked = attrs.withColumn("p", prev).withColumn("cur", F.struct("seq", *ATTRIBUTES))
    starts = (F.col("p").isNull() | (F.col("p.seq") != F.col("seq") - 1)
              | ~_same_attributes("p", "cur"))
    marked = marked.withColumn("new", starts.cast("int")) \
        .withColumn("version", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    last_seq = runs.agg(F.max("seq")).first()[0]
    grouped = marked.groupBy("licence_id", "version").agg(
        F.min_by("run_id", "seq").alias("valid_from_run"), F.max_by("run_id", "seq").alias("valid_to_run"),
        F.max("seq").alias("to_seq"), F.first(F.struct(*ATTRIBUTES)).alias("a"))
    return grouped.select("licence_id", "valid_from_run", "valid_to_run",
                      *[F.col(f"a.{c}").alias(c) for c in ATTRIBUTES],
                      (F.col("to_seq") == F.lit(last_seq)).alias("is_current"))


def licence_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every published run, in order, into a stored version table,
    then merges the newest run again; returns the table."""
    a, r = _load(spark, data_dir, "assignments", "fetch_runs")
    return merge_runs_into_version_store(a, r, work_dir(spark, "licence-versions"))


LICENCE_VERSIONS_SQL = "WITH " + FIRST_ROWS_SQL + """,
m AS (SELECT *, lag(seq) OVER w AS pseq,
        lag({'licensee': licensee, 'channel': channel, 'frequency': frequency, 'location': location, 'status': status, 'suppressed': suppressed}) OVER w AS pa
      FROM fr WINDOW w AS (PARTITION BY licence_id ORDER BY seq)),
n AS (SELECT *, sum(CASE WHEN pseq IS NULL OR pseq <> seq - 1
        OR pa.licensee IS DISTINCT FROM licensee OR pa.channel IS DISTINCT FROM channel
        OR pa.frequency IS DISTINCT FROM frequency OR pa.location IS DISTINCT FROM location
        OR pa.status IS DISTINCT FROM status OR pa.suppressed IS DISTINCT FROM suppressed THEN 1 ELSE 0 END)
        OVER (PARTITION BY licence_id ORDER BY seq) AS v FROM m)
SELECT licence_id, arg_min(run_id, seq) AS valid_from_run, arg_max(run_id, seq) AS valid_to_run,
  any_value(licensee) AS licensee, any_value(channel) AS channel, any_value(frequency) AS frequency,
  any_value(location) AS location, any_value(status) AS status, any_value(suppressed) AS suppressed,
  max(seq) = (SELECT max(seq) FROM pub) AS is_current
FROM n GROUP BY licence_id, v"""


def current_licences(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """The current-state table after merging every published run in order:
    one row per licence of the last run with ``since_run``, the first run of
    its current unchanged stretch."""
    return current_state(licence_versions(assignments, fetch_runs))


def current_state(versions: DataFrame) -> DataFrame:
    """The licences of the last merged run: their open versions.  A merge adds
    new licences, changes others and ends the versions of those not served."""
    return versions.filter("is_current").select("licence_id", *ATTRIBUTES, F.col("valid_from_run").alias("since_run"))


def current_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges every published run, in order, into a stored version table, then
    the newest and the oldest run again, and returns the current state."""
    a, r = _load(spark, data_dir, "assignments", "fetch_runs")
    table = merge_runs_into_version_store(a, r, work_dir(spark, "current-licences"))
    return current_state(table)


CURRENT_LICENCES_SQL = """
SELECT licence_id, licensee, channel, frequency, location, status, suppressed, valid_from_run AS since_run
FROM (""" + LICENCE_VERSIONS_SQL + """) WHERE is_current"""


# ---------------------------------------------------------------- incremental merges

def merge_run_into_versions(versions: DataFrame | None, run_rows: DataFrame, run_id: int,
                            prev_run_id: int | None, check_replay: bool = True) -> DataFrame:
    """Merge one run into the version table as it arrives.

    ``versions`` has ``VERSION_COLUMNS``.  A licence whose open version ended
    at the previous run with equal attributes has it extended; otherwise a
    new version starts.  Versions not extended are closed.  If the run is
    already the table's last run, the table is returned unchanged; callers
    that rule replays out themselves pass ``check_replay=False`` to skip
    that scan.
    """
    new = run_rows.select("licence_id", F.struct(*ATTRIBUTES).alias("n"))
    if versions is None:
        return new.select("licence_id", F.lit(run_id).cast("long").alias("valid_from_run"),
                          F.lit(run_id).cast("long").alias("valid_to_run"),
                          *[F.col(f"n.{c}").alias(c) for c in ATTRIBUTES], F.lit(True).alias("is_current"))
    if check_replay and not versions.filter((F.col("valid_to_run") == run_id) & F.col("is_current")).isEmpty():
        return versions
    is_open = F.col("is_current") & F.coalesce(F.col("valid_to_run") == F.lit(prev_run_id), F.lit(False))
    open_v = versions.filter(is_open)
    closed = versions.filter(~is_open).withColumn("is_current", F.lit(False))
    cand = open_v.select("licence_id", "valid_from_run", F.struct(*ATTRIBUTES).alias("o"),
                         F.struct(*VERSION_COLUMNS[:-1]).alias("ov"))
    joined = new.join(cand, "licence_id", "full")
    extend = F.col("n").isNotNull() & F.col("o").isNotNull() & _same_attributes("o", "n")
    now = F.lit(run_id).cast("long")

    def version(from_run: Column, to_run: Column, attrs: str, current: bool) -> Column:
        return F.struct(F.col("licence_id").alias("licence_id"), from_run.alias("valid_from_run"),
                        to_run.alias("valid_to_run"), *[F.col(f"{attrs}.{c}").alias(c) for c in ATTRIBUTES],
                        F.lit(current).alias("is_current"))

    # Each licence of the join yields its extended version, or a started
    # and/or an ended one, in a single pass.
    extended = version(F.col("valid_from_run"), now, "n", True)
    started = F.when(F.col("n").isNotNull(), version(now, now, "n", True))
    ended = F.when(F.col("o").isNotNull(), version(F.col("ov.valid_from_run"), F.col("ov.valid_to_run"), "ov", False))
    out = F.when(extend, F.array(extended)).otherwise(F.filter(F.array(started, ended), lambda v: v.isNotNull()))
    touched = joined.select(F.explode(out).alias("v")).select("v.*")
    return closed.select(*VERSION_COLUMNS).unionByName(touched.select(*VERSION_COLUMNS))


def published_run_list(assignments: DataFrame, fetch_runs: DataFrame) -> list[tuple[int, int | None]]:
    """(run_id, prev_run_id) of every published run in schedule order; one
    small row per run."""
    rows = R.published_runs(assignments, fetch_runs).orderBy("seq").select("run_id", "prev_run_id").collect()
    return [(r["run_id"], r["prev_run_id"]) for r in rows]


def attributes_of_run(assignments: DataFrame, run_id: int) -> DataFrame:
    """(licence_id, attributes) of one run's latest landing."""
    rows = R.run_landing_records(assignments, run_id)
    return R.first_row_per_licence(rows, ATTRIBUTES).drop("run_id")


# Columns of the staged run attributes; ``run_id`` is the folder partition.
STAGED_RUN_SCHEMA = ("licence_id long, licensee string, channel string, frequency double, location string, "
                     "status string, suppressed boolean, run_id long")


def stage_run_attributes(assignments: DataFrame, fetch_runs: DataFrame, path: str) -> list[tuple[int, int | None]]:
    """Write every published run's (licence_id, attributes) partitioned by
    run in one pass over the records, and return (run_id, prev_run_id) of
    the runs in schedule order.  Each merge then reads only its own run's
    partition, as an hourly refresh reads only the run that arrived."""
    runs = R.published_runs(assignments, fetch_runs).cache()
    run_attributes(assignments, runs).drop("seq").write.mode("overwrite") \
        .partitionBy("run_id").parquet(path)
    order = runs.orderBy("seq").select("run_id", "prev_run_id").collect()
    runs.unpersist()
    return [(r["run_id"], r["prev_run_id"]) for r in order]


# ---------------------------------------------------------------- stored version table

# Stored columns of a merge folder; ``run`` and ``is_current`` are folder
# partitions.  Giving the schema spares a footer read on every open.
STORED_VERSION_SCHEMA = ("licence_id long, valid_from_run long, valid_to_run long, licensee string, "
                         "channel string, frequency double, location string, status string, "
                         "suppressed boolean")


def _merge_folder(store: str, run_id: int) -> str:
    return f"{store}/merges/run={run_id}"


def open_versions(spark: SparkSession, folder: str) -> DataFrame | None:
    """The versions that a merge left open; None if there are none."""
    try:
        stored = spark.read.schema(STORED_VERSION_SCHEMA).parquet(f"{folder}/is_current=true")
    except AnalysisException:
        return None
    return stored.withColumn("is_current", F.lit(True)).select(*VERSION_COLUMNS)


def merge_into_version_store(store: str | Ledger, run_rows: DataFrame, run_id: int, prev_run_id: int | None) -> bool:
    """Merge one run into the version store; False when the run was already
    merged, which leaves the store unchanged.

    Each merge writes its own folder, split by ``is_current``: the versions
    it closed, which never change again, and the versions left open.  A merge
    reads only the open versions of the previous run's merge, so the cost of
    an hourly merge follows the current register, not its whole history.  The
    ledger names finished merges; one that stopped halfway is done again.
    Runs are merged in order: without its previous run a merge is refused.
    """
    spark = run_rows.sparkSession
    ledger = store if isinstance(store, Ledger) else Ledger(spark, store)
    merged = ledger.folders()
    if str(run_id) in merged:
        return False
    if prev_run_id is not None and str(prev_run_id) not in merged:
        raise ValueError(f"run {prev_run_id} must be merged before run {run_id}")
    before = open_versions(spark, merged[str(prev_run_id)]) if prev_run_id is not None else None
    # The ledger rules replays out, so the merge skips its own check.
    result = merge_run_into_versions(before, run_rows, run_id, prev_run_id, check_replay=False)
    folder = _merge_folder(ledger.home, run_id)
    result.write.mode("overwrite").partitionBy("is_current").parquet(folder)
    ledger.enter({run_id: folder})
    return True


def read_version_store(spark: SparkSession, store: str | Ledger, newest_run: int) -> DataFrame:
    """The version table: every closed version, plus the versions open after
    the merge of ``newest_run``."""
    ledger = store if isinstance(store, Ledger) else Ledger(spark, store)
    stored = spark.read.schema(STORED_VERSION_SCHEMA + ", run long, is_current boolean") \
        .option("basePath", f"{ledger.home}/merges").parquet(*ledger.folders().values())
    current = F.col("is_current")
    live = ~current | (F.col("run") == F.lit(newest_run))
    return stored.filter(live).select(
        *[F.col(c) for c in VERSION_COLUMNS[:-1]], current.alias("is_current"))


def merge_runs_into_version_store(assignments: DataFrame, fetch_runs: DataFrame, out_dir: str) -> DataFrame:
    """Merge every published run in schedule order into a version store
    under ``out_dir``, merge the newest and the oldest run again (replays, which
    change nothing), and return the version table."""
    spark = assignments.sparkSession
    order = stage_run_attributes(assignments, fetch_runs, f"{out_dir}/runs")
    if not order:
        return spark.createDataFrame([], "licence_id long, valid_from_run long, valid_to_run long, "
                                         "licensee string, channel string, frequency double, location string, "
                                         "status string, suppressed boolean, is_current boolean")
    staged = spark.read.schema(STAGED_RUN_SCHEMA).parquet(f"{out_dir}/runs")
    store = Ledger(spark, f"{out_dir}/versions")
    for run_id, prev in [*order, order[-1], order[0]]:
        rows = staged.filter(F.col("run_id") == F.lit(run_id)).drop("run_id")
        merge_into_version_store(store, rows, run_id, prev)
    return read_version_store(spark, store, order[-1][0])
