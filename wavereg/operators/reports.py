"""Display reports: the leaderboard preview, freshness and summary display.

These reshape small per-run results for a portal.  The clock (``now``), the
refresh interval and the display zone are parameters, never the wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import time as TM
from ..functions.text import display_cell, field_text, is_current
from ..sources import tables
from .holders import PUBLISHED_RUNS_SQL, snapshot_summary, top_holders
from .paging import sorted_order
from .records import latest_published_records

# Clock used by the stored-table job of the freshness report: one hour after
# the last scheduled run of the register's 36-hour window.
REPORT_CLOCK = dt.datetime(2026, 6, 2, 12, 0, 0, tzinfo=dt.timezone.utc)


def _load(spark, data_dir, *names):
    return [tables.load(spark, data_dir, n) for n in names]


def preview_leaderboard(assignments: DataFrame, fetch_runs: DataFrame, n: int = 10) -> DataFrame:
    """First ``n`` leaderboard rows with display labels and cleaned cells."""
    board = top_holders(assignments, fetch_runs)
    order = Window.orderBy(F.col("assignment_count").desc(), F.col("licensee").asc_nulls_last())
    ranked = board.withColumn("row_no", F.row_number().over(order))
    return ranked.filter(F.col("row_no") <= n).select(
        F.col("row_no").cast("int").alias("row_no"), display_cell("licensee").alias("Licensee"),
        F.col("assignment_count").cast("string").alias("Assignments"))


def preview_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_leaderboard(*_load(spark, data_dir, "assignments", "fetch_runs"))


PREVIEW_LEADERBOARD_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
t AS (SELECT NULLIF(licensee, '') AS licensee, count(*) AS n FROM lastrec
      WHERE location <> '' AND location <> 'MOBILE' GROUP BY 1 ORDER BY n DESC, licensee ASC NULLS LAST LIMIT 25),
r AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, licensee ASC NULLS LAST) AS INTEGER) AS row_no, licensee, n FROM t)
SELECT row_no, replace(coalesce(licensee, 'N/A'), '"', '') AS Licensee, CAST(n AS VARCHAR) AS Assignments
FROM r WHERE row_no <= 10"""


# Field and title of each column in the preview of licences.
LICENCE_COLUMNS = [("licensee", "Licensee"), ("frequency", "Frequency (MHz)"), ("location", "Location"), ("status", "Status")]


def select_labelled(df: DataFrame, columns: list[tuple[str, str]]) -> list[Column]:
    """The named columns as displayed cells under their titles; ``N/A`` for a
    column that ``df`` doesn't have."""
    return [(display_cell(field_text(name, name)) if name in df.columns else F.lit("N/A")).alias(title) for name, title in columns]


def preview_licences(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` records with the highest licence IDs, as a portal shows them, and
    whether their status counts as current."""
    order = sorted_order()
    first = records.orderBy(*order).limit(n).withColumn("row_no", F.row_number().over(Window.orderBy(*order)))
    return first.select("row_no", *select_labelled(records, LICENCE_COLUMNS), is_current("status").alias("is_current"))


def preview_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_licences(latest_published_records(*_load(spark, data_dir, "assignments", "fetch_runs")))


PREVIEW_LICENCES_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
r AS (SELECT *, CAST(row_number() OVER (ORDER BY licence_id DESC NULLS LAST, feed_id, page, pos) AS INTEGER) AS row_no FROM lastrec)
SELECT row_no, replace(coalesce(licensee, 'N/A'), '"', '') AS Licensee,
  coalesce(regexp_replace(CAST(frequency AS VARCHAR), '\\.0$', ''), 'N/A') AS "Frequency (MHz)",
  replace(coalesce(location, 'N/A'), '"', '') AS Location, replace(coalesce(status, 'N/A'), '"', '') AS Status,
  coalesce(contains(status, 'CURRENT'), false) AS is_current FROM r WHERE row_no <= 10"""


def freshness_report(fetch_runs: DataFrame, now: dt.datetime, interval_minutes: int = 60) -> DataFrame:
    """Per completed run: age in hours, next refresh time and countdown text
    at clock time ``now``."""
    clock = F.lit(now).cast("timestamp")
    runs = fetch_runs.filter(F.col("completed_at").isNotNull()).select(
        "run_id", TM.to_second("completed_at").alias("last_update"))
    due = TM.next_refresh("last_update", interval_minutes)
    return runs.select("run_id", "last_update", TM.hours_since("last_update", clock).alias("hours_since"),
                       due.alias("next_refresh"), TM.refresh_countdown(due, clock).alias("countdown"))


def freshness_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (r,) = _load(spark, data_dir, "fetch_runs")
    return freshness_report(r, REPORT_CLOCK)


FRESHNESS_REPORT_SQL = """
WITH b AS (SELECT run_id, date_trunc('second', completed_at) AS last_update,
                  TIMESTAMPTZ '2026-06-02 12:00:00+00' AS now FROM fetch_runs WHERE completed_at IS NOT NULL),
c AS (SELECT *, epoch_ms(now) - epoch_ms(last_update) AS ms, last_update + INTERVAL 60 MINUTE AS next_refresh,
             epoch_ms(last_update + INTERVAL 60 MINUTE) - epoch_ms(now) AS left_ms FROM b)
SELECT run_id, last_update, floor((ms + 180000) / 360000) / 10 AS hours_since, next_refresh,
  CASE WHEN left_ms <= 0 THEN 'Updating...'
       ELSE lpad(CAST(CAST(floor((left_ms % 3600000) / 60000) AS BIGINT) AS VARCHAR), 2, '0') || ':' ||
            lpad(CAST(CAST(floor((left_ms % 60000) / 1000) AS BIGINT) AS VARCHAR), 2, '0') END AS countdown
FROM c"""


def published_by_hour(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """What users of the register saw at each scheduled refresh time.

    A landing is visible from its arrival or its run's completion on,
    whichever is later.  Of the visible ones users see that of the run
    scheduled last, and of its landings the newest.  Records are reduced to a
    row per landing first; the window runs over these and the refresh times.
    """
    landings = assignments.groupBy("run_id", "landed_at", "licensee").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("run_id", "landed_at").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("holders"))
    done = fetch_runs.filter(F.col("completed_at").isNotNull()).select("run_id", "scheduled_at", "completed_at")
    visible = landings.join(done, "run_id").select(
        F.greatest("landed_at", "completed_at").alias("at"), F.lit(False).alias("asked"),
        F.struct("scheduled_at", "run_id", "landed_at", "completed_at", "records", "holders").alias("seen"))
    moments = fetch_runs.select(F.col("scheduled_at").alias("at")).distinct().withColumn("asked", F.lit(True))
    so_far = Window.orderBy("at", "asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = visible.unionByName(moments, allowMissingColumns=True).withColumn("seen", F.max("seen").over(so_far))
    return events.filter("asked").select(
        F.col("at").alias("moment"), "seen.run_id", "seen.landed_at",
        TM.whole_seconds("at", "seen.completed_at").alias("age_s"), "seen.records", "seen.holders")


def published_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_by_hour(*_load(spark, data_dir, "assignments", "fetch_runs"))


PUBLISHED_BY_HOUR_SQL = """
WITH l AS (SELECT run_id, landed_at, count(*) AS records,
             count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders
           FROM assignments GROUP BY 1, 2),
p AS (SELECT l.*, r.scheduled_at, r.completed_at FROM l JOIN fetch_runs r ON l.run_id = r.run_id WHERE completed_at IS NOT NULL),
s AS (SELECT moment, p.*, row_number() OVER (PARTITION BY moment
               ORDER BY p.scheduled_at DESC NULLS LAST, p.run_id DESC, p.landed_at DESC) AS place
      FROM (SELECT DISTINCT scheduled_at AS moment FROM fetch_runs) m
      LEFT JOIN p ON p.landed_at <= m.moment AND p.completed_at <= m.moment)
SELECT moment, run_id, landed_at, CAST(floor((epoch_us(moment) - epoch_us(completed_at)) / 1000000) AS BIGINT) AS age_s,
  records, holders FROM s WHERE place = 1"""


def summary_display(assignments: DataFrame, fetch_runs: DataFrame, zone: str = "Pacific/Auckland") -> DataFrame:
    """Each published run's summary formatted for display."""
    s = snapshot_summary(assignments, fetch_runs)
    return s.select("run_id", TM.format_count("totalLicenses").alias("total_text"),
                    TM.format_count("uniqueHolders").alias("holders_text"),
                    TM.iso_utc("lastUpdateUTC").alias("iso_utc"),
                    TM.local_time("lastUpdateUTC", zone).alias("local_time"))


def summary_display_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_display(*_load(spark, data_dir, "assignments", "fetch_runs"))
