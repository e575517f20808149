"""Which landed rows make up a run, and which runs are published.

A run may be landed more than once; only its latest landing counts.  A run
is published when its ``completed_at`` is set and it has landed rows.  Runs
are ordered by ``scheduled_at``.

Every helper here reduces the large ``assignments`` table to one row per
landing or per run before anything is joined back, so the only full-size
work is one scan with a broadcast join against a counted, tiny key table,
or, for the newest run alone, one scan with that run's key pushed into it.
A window partitioned by run over raw rows would put a whole run (a third of
the data in the worst case) in one task, so none is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import bounded_broadcast


def landings(assignments: DataFrame) -> DataFrame:
    """One row per (run_id, landed_at) with its row count."""
    return assignments.groupBy("run_id", "landed_at").agg(F.count(F.lit(1)).alias("rows"))


def latest_landings(assignments: DataFrame) -> DataFrame:
    """One row per run present: the run's largest ``landed_at``."""
    return assignments.groupBy("run_id").agg(F.max("landed_at").alias("landed_at"))


def run_records(assignments: DataFrame) -> DataFrame:
    """Rows of every run's latest landing, published or not."""
    keys = latest_landings(assignments)
    return assignments.join(bounded_broadcast(keys), ["run_id", "landed_at"], "left_semi")


def published_runs(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Completed runs that have landed rows, in schedule order.

    Columns: run_id, landed_at (latest landing), scheduled_at, completed_at,
    seq (1-based position by scheduled_at), prev_run_id, next_run_id.  The
    window runs over this table of one row per run, never over records.
    """
    latest = latest_landings(assignments)
    runs = fetch_runs.filter(F.col("completed_at").isNotNull()).select(
        "run_id", "scheduled_at", "completed_at")
    joined = latest.join(runs, "run_id", "inner")
    order = Window.orderBy("scheduled_at", "run_id")
    return joined.select(
        "run_id", "landed_at", "scheduled_at", "completed_at",
        F.row_number().over(order).alias("seq"),
        F.lag("run_id").over(order).alias("prev_run_id"),
        F.lead("run_id").over(order).alias("next_run_id"),
    )


def latest_published_run(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """The published run with the largest ``scheduled_at`` (one row at most)."""
    return published_runs(assignments, fetch_runs).orderBy(
        F.col("scheduled_at").desc(), F.col("run_id").desc()).limit(1)


def attach_runs(records: DataFrame, runs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Keep the rows of each run's chosen landing and add run columns.

    ``runs`` has one row per run with ``run_id`` and ``landed_at``; it is
    broadcast after its size is checked.
    """
    extra = [c for c in (columns or []) if c not in ("run_id", "landed_at")]
    keys = runs.select("run_id", "landed_at", *extra)
    return records.join(bounded_broadcast(keys), ["run_id", "landed_at"], "inner")


def published_records(assignments: DataFrame, fetch_runs: DataFrame,
                      columns: list[str] | None = None) -> DataFrame:
    """Rows of the latest landing of every published run."""
    return attach_runs(assignments, published_runs(assignments, fetch_runs), columns)


def landing_filter(run_id: int, landed_us: int):
    """Condition selecting one landing by literals, which the Parquet scan
    receives as pushed filters (partition pruning when the records are
    partitioned by run, row-group skipping otherwise)."""
    return (F.col("run_id") == F.lit(run_id)) & \
        (F.col("landed_at") == F.timestamp_micros(F.lit(landed_us)))


def latest_published_records(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Rows of the latest landing of the newest published run.

    The newest run's key is one row of a per-run aggregate; it is read on
    the driver and applied as literal filters, so only that landing's data
    is scanned instead of every run's.
    """
    key = latest_published_run(assignments, fetch_runs).select(
        "run_id", F.unix_micros("landed_at").alias("landed_us")).first()
    if key is None:
        return assignments.filter(F.lit(False))
    return assignments.filter(landing_filter(key["run_id"], key["landed_us"]))


def run_landing_records(assignments: DataFrame, run_id: int) -> DataFrame:
    """Rows of one run's latest landing."""
    rows = assignments.filter(F.col("run_id") == F.lit(run_id))
    return run_records(rows)


def first_row_per_licence(records: DataFrame, columns: list[str]) -> DataFrame:
    """Per (run_id, licence_id), the row with the smallest (feed_id, page, pos).

    A licence appears at most a few times per run, so this aggregate spreads
    evenly; ``min`` over a struct keeps it a partial-then-final aggregate.
    """
    keyed = records.filter(F.col("licence_id").isNotNull())
    picked = keyed.groupBy("run_id", "licence_id").agg(
        F.min(F.struct("feed_id", "page", "pos", *columns)).alias("r"))
    return picked.select("run_id", "licence_id", *[F.col(f"r.{c}").alias(c) for c in columns])
