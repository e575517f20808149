"""Filters, projections and data-quality checks over landed records.

All of these are narrow scans or two-phase aggregates.  Where rows must be
compared with a neighbour (page order) the window is partitioned by page,
which holds at most one page of items, and page boundaries are stitched
with a second window over one summary row per page.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import extra as X
from ..functions.text import SILVER_COLUMNS, location_kind, silver_text_columns
from ..functions.time import whole_seconds
from ..session import bounded_broadcast, work_dir
from ..sources import tables
from . import records as R
from .holders import PUBLISHED_RUNS_SQL, RUN_RECORDS_SQL


def _load(spark, data_dir, *names):
    return [tables.load(spark, data_dir, n) for n in names]


# ---------------------------------------------------------------- filters and projections

def filter_current_transmit(df: DataFrame, status: str = "CURRENT", txrx: str = "TRN") -> DataFrame:
    """Rows whose status and direction equal the requested values exactly."""
    return df.filter((F.col("status") == status) & (F.col("txrx") == txrx))


def filter_non_mobile(df: DataFrame) -> DataFrame:
    """Rows whose location is set and not exactly ``MOBILE``; ``Mobile`` and
    ``mobile `` stay, unknown locations go."""
    return df.filter((F.col("location") != "") & (F.col("location") != "MOBILE"))


def filter_current_transmit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (a,) = _load(spark, data_dir, "assignments")
    return filter_current_transmit(a).select("run_id", "licence_id", "licensee", "status", "txrx")


FILTER_CURRENT_TRANSMIT_SQL = """
SELECT run_id, licence_id, licensee, status, txrx FROM assignments WHERE status = 'CURRENT' AND txrx = 'TRN'"""


def filter_non_mobile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (a,) = _load(spark, data_dir, "assignments")
    return filter_non_mobile(a).select("run_id", "licence_id", "licensee", "location")


FILTER_NON_MOBILE_SQL = """
SELECT run_id, licence_id, licensee, location FROM assignments WHERE location <> '' AND location <> 'MOBILE'"""


def project_licences(df: DataFrame) -> DataFrame:
    """The nine published fields in published order and names, unchanged."""
    return df.select(*[F.col(src).alias(out) for out, src in SILVER_COLUMNS])


def project_licences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (a,) = _load(spark, data_dir, "assignments")
    return project_licences(a)


PROJECT_LICENCES_SQL = """
SELECT licence_id AS licenceId, licence_number AS licenceNumber, licensee, channel, frequency, location,
       status, txrx, suppressed FROM assignments"""


def as_text(df: DataFrame) -> DataFrame:
    """The nine published fields as text, ``''`` read as null."""
    return df.select(*silver_text_columns())


def as_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    (a,) = _load(spark, data_dir, "assignments")
    return as_text(a)


# Shortest decimal text of a double with no trailing .0, as DuckDB writes it.
SILVER_TEXT_SELECT = """
NULLIF(CAST(licence_id AS VARCHAR), '') AS licenceId, NULLIF(CAST(licence_number AS VARCHAR), '') AS licenceNumber,
NULLIF(licensee, '') AS licensee, NULLIF(channel, '') AS channel,
regexp_replace(CAST(frequency AS VARCHAR), '\\.0$', '') AS frequency,
NULLIF(location, '') AS location, NULLIF(status, '') AS status, NULLIF(txrx, '') AS txrx,
CAST(suppressed AS VARCHAR) AS suppressed"""

AS_TEXT_SQL = "SELECT " + SILVER_TEXT_SELECT + " FROM assignments"


def filter_mismatches(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Rows the service returned although they fail their run's own status or
    direction filter (every landing)."""
    runs = bounded_broadcast(fetch_runs.select("run_id", "status_filter", "txrx_filter"))
    joined = assignments.join(runs, "run_id", "inner")
    bad_s = ~F.coalesce(F.col("status") == F.col("status_filter"), F.lit(False))
    bad_t = ~F.coalesce(F.col("txrx") == F.col("txrx_filter"), F.lit(False))
    reason = F.when(bad_s & bad_t, "both").when(bad_s, "status").when(bad_t, "txrx")
    return joined.select("run_id", "feed_id", "page", "pos", "landed_at", "status", "txrx",
                         reason.alias("reason")).filter(F.col("reason").isNotNull())


def mismatch_counts(mismatches: DataFrame) -> DataFrame:
    """Mismatched rows per run and reason."""
    return mismatches.groupBy("run_id", "reason").agg(F.count(F.lit(1)).alias("rows"))


def filter_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the counts per run and reason as a small report into a new
    folder and returns the mismatched rows."""
    rows = filter_mismatches(*_load(spark, data_dir, "assignments", "fetch_runs"))
    mismatch_counts(rows).write.mode("overwrite").parquet(work_dir(spark, "filter-mismatches"))
    return rows


FILTER_MISMATCHES_SQL = """
SELECT a.run_id, feed_id, page, pos, landed_at, status, txrx,
  CASE WHEN coalesce(status = status_filter, false) = false AND coalesce(txrx = txrx_filter, false) = false THEN 'both'
       WHEN coalesce(status = status_filter, false) = false THEN 'status' ELSE 'txrx' END AS reason
FROM assignments a JOIN fetch_runs r ON a.run_id = r.run_id
WHERE coalesce(status = status_filter, false) = false OR coalesce(txrx = txrx_filter, false) = false"""


# ---------------------------------------------------------------- value profiles

def location_kinds(assignments: DataFrame) -> DataFrame:
    """Rows and distinct licences per run by location kind."""
    recs = R.run_records(assignments)
    return recs.groupBy("run_id", location_kind("location").alias("kind")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("licence_id").alias("licences"))


def location_kinds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return location_kinds(*_load(spark, data_dir, "assignments"))


LOCATION_KINDS_SQL = "WITH " + RUN_RECORDS_SQL + """
SELECT run_id, CASE WHEN location IS NULL THEN 'unknown' WHEN location = '' THEN 'empty'
  WHEN location = 'MOBILE' THEN 'mobile_exact' WHEN upper(trim(location)) = 'MOBILE' THEN 'mobile_variant'
  ELSE 'site' END AS kind, count(*) AS rows, count(DISTINCT licence_id) AS licences
FROM rec GROUP BY 1, 2"""


def value_spellings(assignments: DataFrame) -> DataFrame:
    """Rows per raw spelling of status, direction and mobile location per run."""
    recs = R.run_records(assignments)
    mobile = F.upper(F.trim(F.col("location"))) == "MOBILE"
    pairs = F.array(
        F.struct(F.lit("status").alias("field"), F.col("status").alias("value")),
        F.struct(F.lit("txrx").alias("field"), F.col("txrx").alias("value")),
        F.when(mobile, F.struct(F.lit("mobile").alias("field"), F.col("location").alias("value"))))
    exploded = recs.select("run_id", F.explode(F.filter(pairs, lambda p: p.isNotNull())).alias("p"))
    return exploded.groupBy("run_id", F.col("p.field").alias("field"), F.col("p.value").alias("value")) \
        .agg(F.count(F.lit(1)).alias("rows"))


def value_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return value_spellings(*_load(spark, data_dir, "assignments"))


VALUE_SPELLINGS_SQL = "WITH " + RUN_RECORDS_SQL + """
SELECT run_id, 'status' AS field, status AS value, count(*) AS rows FROM rec GROUP BY 1, 2, 3
UNION ALL SELECT run_id, 'txrx', txrx, count(*) FROM rec GROUP BY 1, 2, 3
UNION ALL SELECT run_id, 'mobile', location, count(*) FROM rec WHERE upper(trim(location)) = 'MOBILE' GROUP BY 1, 2, 3"""

_PROFILED = ["licence_id", "feed_id", "page", "pos", "licence_number", "licensee", "channel",
             "frequency", "location", "status", "txrx", "suppressed", "extra"]
_TEXT = {"licensee", "channel", "location", "status", "txrx", "extra"}


def null_profile(assignments: DataFrame) -> DataFrame:
    """Per run and column: rows, nulls, empty texts and blank texts.

    One wide aggregate computes every counter in a single pass, then the
    result (one row per run) is unpivoted.
    """
    recs = R.run_records(assignments)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in _PROFILED:
        aggs.append(F.count(F.when(F.col(c).isNull(), 1)).alias(f"{c}__n"))
        if c in _TEXT:
            aggs.append(F.count(F.when(F.col(c) == "", 1)).alias(f"{c}__e"))
            aggs.append(F.count(F.when(F.col(c).rlike(r"^\s+$"), 1)).alias(f"{c}__b"))
    wide = recs.groupBy("run_id").agg(*aggs)
    zero = F.lit(0).cast("long")
    entries = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__n").alias("nulls"),
                 (F.col(f"{c}__e") if c in _TEXT else zero).alias("empties"),
                 (F.col(f"{c}__b") if c in _TEXT else zero).alias("blanks"))
        for c in _PROFILED])
    return wide.select("run_id", "rows", F.explode(entries).alias("e")).select(
        "run_id", "e.column", "rows", "e.nulls", "e.empties", "e.blanks")


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_profile(*_load(spark, data_dir, "assignments"))


NULL_PROFILE_SQL = "WITH " + RUN_RECORDS_SQL + " " + " UNION ALL ".join(
    f"SELECT run_id, '{c}' AS column, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    + (f"count(*) FILTER (WHERE {c} = '') AS empties, "
       f"count(*) FILTER (WHERE regexp_matches({c}, '^\\s+$')) AS blanks "
       if c in _TEXT else "CAST(0 AS BIGINT) AS empties, CAST(0 AS BIGINT) AS blanks ")
    + "FROM rec GROUP BY run_id" for c in _PROFILED)


# ---------------------------------------------------------------- repeats and landings

_ROW_FIELDS = ["licence_number", "licensee", "channel", "frequency", "location", "status",
               "txrx", "suppressed", "extra", "feed_id"]


def repeated_records(assignments: DataFrame) -> DataFrame:
    """Licence IDs served more than once within a run's latest landing.

    ``same_values`` holds when the smallest and largest row (all columns but
    page and pos) are equal, so no pairwise comparison is needed.
    """
    recs = R.run_records(assignments).filter(F.col("licence_id").isNotNull())
    row = F.struct(*_ROW_FIELDS)
    per = recs.groupBy("run_id", "licence_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("lo"), F.max(row).alias("hi"),
        F.count_distinct(F.struct("feed_id", "page", "pos")).alias("positions"))
    return per.filter(F.col("copies") > 1).select(
        "run_id", "licence_id", "copies", (F.col("lo") == F.col("hi")).alias("same_values"), "positions")


def repeated_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_records(*_load(spark, data_dir, "assignments"))


REPEATED_RECORDS_SQL = "WITH " + RUN_RECORDS_SQL + """
SELECT run_id, licence_id, count(*) AS copies,
  count(DISTINCT (licence_number, licensee, channel, frequency, location, status, txrx, suppressed, extra, feed_id)) = 1 AS same_values,
  count(DISTINCT (feed_id, page, pos)) AS positions
FROM rec WHERE licence_id IS NOT NULL GROUP BY run_id, licence_id HAVING count(*) > 1"""

_ALL_BUT_LANDED = ["licence_id", "run_id", "feed_id", "page", "pos", "licence_number", "licensee",
                   "channel", "frequency", "location", "status", "txrx", "suppressed", "extra"]


def replayed_landings(assignments: DataFrame) -> DataFrame:
    """Runs landed more than once, and whether the last landing holds the same
    multiset of rows as the first.

    The two landings are compared by a signed count per distinct row in one
    aggregate (null-safe, since grouping treats nulls as equal), not by a join.
    """
    land = R.landings(assignments).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landings"), F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at")).filter(F.col("landings") > 1)
    land = land.cache()
    keyed = assignments.join(bounded_broadcast(land.select("run_id", "first_landed_at", "last_landed_at")),
                             "run_id", "inner")
    sign = (F.when(F.col("landed_at") == F.col("first_landed_at"), 1)
            .when(F.col("landed_at") == F.col("last_landed_at"), -1))
    signed = keyed.select(*_ALL_BUT_LANDED, sign.alias("s")).filter(F.col("s").isNotNull())
    diff = signed.groupBy(*_ALL_BUT_LANDED).agg(F.sum("s").alias("d")) \
        .groupBy("run_id").agg(F.count(F.when(F.col("d") != 0, 1)).alias("unequal"))
    out = land.join(diff, "run_id", "left")
    return out.select("run_id", "landings", "first_landed_at", "last_landed_at",
                      (F.coalesce("unequal", F.lit(0)) == 0).alias("same_rows"))


def replayed_landings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return replayed_landings(*_load(spark, data_dir, "assignments"))


REPLAYED_LANDINGS_SQL = """
WITH l AS (SELECT run_id, count(DISTINCT landed_at) AS landings, min(landed_at) AS f, max(landed_at) AS t
           FROM assignments GROUP BY run_id HAVING count(DISTINCT landed_at) > 1),
a AS (SELECT licence_id, x.run_id, feed_id, page, pos, licence_number, licensee, channel, frequency, location,
             status, txrx, suppressed, extra FROM assignments x JOIN l ON x.run_id = l.run_id AND x.landed_at = l.f),
b AS (SELECT licence_id, x.run_id, feed_id, page, pos, licence_number, licensee, channel, frequency, location,
             status, txrx, suppressed, extra FROM assignments x JOIN l ON x.run_id = l.run_id AND x.landed_at = l.t),
d AS (SELECT run_id FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
      UNION SELECT run_id FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a))
SELECT run_id, landings, f AS first_landed_at, t AS last_landed_at, run_id NOT IN (SELECT run_id FROM d) AS same_rows
FROM l"""


def landing_lag(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per landing: rows, seconds after the run started, and whether it is the
    run's latest."""
    land = R.landings(assignments)
    w = Window.partitionBy("run_id")
    land = land.withColumn("is_latest", F.col("landed_at") == F.max("landed_at").over(w))
    runs = bounded_broadcast(fetch_runs.select("run_id", "started_at"))
    out = land.join(runs, "run_id", "left")
    return out.select("run_id", "landed_at", "rows",
                      whole_seconds("landed_at", "started_at").alias("lag_s"), "is_latest")


def landing_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_lag(*_load(spark, data_dir, "assignments", "fetch_runs"))


LANDING_LAG_SQL = """
WITH l AS (SELECT run_id, landed_at, count(*) AS rows FROM assignments GROUP BY 1, 2)
SELECT l.run_id, l.landed_at, l.rows,
  CAST(floor((epoch_us(l.landed_at) - epoch_us(r.started_at)) / 1000000) AS BIGINT) AS lag_s,
  l.landed_at = max(l.landed_at) OVER (PARTITION BY l.run_id) AS is_latest
FROM l LEFT JOIN fetch_runs r ON l.run_id = r.run_id"""


def out_of_order_landings(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Landings that arrived after some landing of a later-scheduled run.

    The comparison runs over the per-landing table (one row per landing,
    broadcast after a size check), never over records.
    """
    land = R.landings(assignments).select("run_id", "landed_at")
    runs = fetch_runs.select("run_id", "scheduled_at")
    sched = land.join(bounded_broadcast(runs), "run_id", "inner").cache()
    other = bounded_broadcast(sched.select(F.col("run_id").alias("o_run"),
                                           F.col("landed_at").alias("o_landed"),
                                           F.col("scheduled_at").alias("o_sched")))
    cond = (F.col("o_sched") > F.col("scheduled_at")) & (F.col("o_landed") < F.col("landed_at"))
    hits = sched.join(other, cond, "inner").groupBy("run_id", "landed_at").agg(
        F.count_distinct("o_run").alias("newer_runs_before"))
    return hits


def out_of_order_landings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_of_order_landings(*_load(spark, data_dir, "assignments", "fetch_runs"))


OUT_OF_ORDER_LANDINGS_SQL = """
WITH l AS (SELECT DISTINCT a.run_id, a.landed_at, r.scheduled_at FROM assignments a JOIN fetch_runs r ON a.run_id = r.run_id)
SELECT x.run_id, x.landed_at, count(DISTINCT y.run_id) AS newer_runs_before
FROM l x JOIN l y ON y.scheduled_at > x.scheduled_at AND y.landed_at < x.landed_at
GROUP BY x.run_id, x.landed_at"""


def land_batches(assignments: DataFrame, path: str) -> list[str]:
    """Store every landing of ``assignments`` as its own batch folder under
    ``path`` in one partitioned write, and return the batch folders.

    Batches are keyed by the landing time in microseconds.  The folders are
    listed from the file index (metadata only), so no data is collected.
    """
    (assignments.withColumn("landing", F.unix_micros("landed_at"))
     .write.mode("overwrite").partitionBy("landing").parquet(path))
    files = assignments.sparkSession.read.parquet(path).inputFiles()
    return sorted({f.rsplit("/", 1)[0] for f in files})


def read_batches(spark: SparkSession, folders: list[str]) -> list[DataFrame]:
    """One DataFrame per batch folder; each reads only its own files."""
    return [spark.read.parquet(folder) for folder in folders]


def union_landings(batches: list[DataFrame]) -> DataFrame:
    """Union of landed batches by column name; repeats and batch-only columns
    are kept (absent columns read as null)."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), batches)


def union_landings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lands each batch separately, unions the batches back and returns rows
    and runs per landing, which must equal the stored table's."""
    (a,) = _load(spark, data_dir, "assignments")
    folders = land_batches(a, work_dir(spark, "landings") + "/batches")
    merged = union_landings(read_batches(spark, folders))
    return merged.groupBy("landed_at").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_distinct("run_id").alias("runs"))


UNION_LANDINGS_SQL = """
SELECT landed_at, count(*) AS rows, count(DISTINCT run_id) AS runs FROM assignments GROUP BY landed_at"""


def partial_run_rows(assignments: DataFrame, fetch_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of runs that never completed or are unknown, and their summary.

    Returns (quarantined rows with a reason, summary per run, landing and feed).
    """
    runs = bounded_broadcast(fetch_runs.select("run_id", F.col("completed_at").isNotNull().alias("done")))
    joined = assignments.join(runs, "run_id", "left")
    reason = F.when(F.col("done").isNull(), "unknown_run").when(~F.col("done"), "failed")
    rows = joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop("done")
    summary = rows.groupBy("run_id", "landed_at", "feed_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("page").alias("pages"),
        F.first("reason").alias("reason"))
    return rows, summary


def partial_run_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves the rows of unfinished runs to a quarantine table, partitioned by
    run, and returns its summary read back from that table."""
    a, r = _load(spark, data_dir, "assignments", "fetch_runs")
    rows, _ = partial_run_rows(a, r)
    out = work_dir(spark, "quarantine-partial-runs")
    rows.write.mode("overwrite").partitionBy("run_id").parquet(out)
    return tables.read_back(rows, out).groupBy("run_id", "landed_at", "feed_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("page").alias("pages"),
        F.first("reason").alias("reason")).select(
        "run_id", "landed_at", "feed_id", "rows", "pages", "reason")


PARTIAL_RUN_ROWS_SQL = """
SELECT a.run_id, landed_at, feed_id, count(*) AS rows, count(DISTINCT page) AS pages,
  CASE WHEN max(r.run_id) IS NULL THEN 'unknown_run' ELSE 'failed' END AS reason
FROM assignments a LEFT JOIN fetch_runs r ON a.run_id = r.run_id
WHERE r.run_id IS NULL OR r.completed_at IS NULL GROUP BY 1, 2, 3"""


def page_order_check(assignments: DataFrame) -> DataFrame:
    """Rows whose licence ID is not below the previous row's, per landing and
    feed in (page, pos) order; repeats and doubled pages count as breaks.

    Inside a page the previous row comes from a window partitioned by page
    (at most one page of items).  The first row of a page takes the last ID
    of the nearest earlier page from a window over one row per page.
    """
    rows = assignments.filter(F.col("licence_id").isNotNull()).select(
        "run_id", "landed_at", "feed_id", "page", "pos", "licence_id")
    page_key = ["run_id", "landed_at", "feed_id", "page"]
    in_page = Window.partitionBy(*page_key).orderBy("pos")
    rows = rows.withColumn("prev_in_page", F.lag("licence_id").over(in_page))
    pages = rows.groupBy(*page_key).agg(F.max_by("licence_id", "pos").alias("last_id"))
    across = Window.partitionBy("run_id", "landed_at", "feed_id").orderBy("page")
    pages = pages.withColumn("prev_page_last", F.lag("last_id").over(across)).drop("last_id")
    joined = rows.join(pages, page_key, "inner")
    prev = F.coalesce("prev_in_page", "prev_page_last")
    return joined.filter(F.col("licence_id") >= prev).select(
        "run_id", "landed_at", "feed_id", "page", "pos", "licence_id", prev.alias("prev_licence_id"))


def page_order_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_order_check(*_load(spark, data_dir, "assignments"))


PAGE_ORDER_CHECK_SQL = """
WITH o AS (SELECT run_id, landed_at, feed_id, page, pos, licence_id,
  lag(licence_id) OVER (PARTITION BY run_id, landed_at, feed_id ORDER BY page, pos) AS prev_licence_id
  FROM assignments WHERE licence_id IS NOT NULL)
SELECT * FROM o WHERE licence_id >= prev_licence_id"""


def page_drift_by_run(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Pages of published runs where paging drift shows.

    Pages are served by licence ID descending, so a page should carry each
    ID once and every ID of page ``p`` should be above every ID of page
    ``p + 1`` of the same feed.  Per page of each published run's latest
    landing (rows with a licence ID) this reports the pages that carry an
    ID more than once, or whose lowest ID is reached by the next page's
    highest ID, with how many IDs sit on both pages.

    Everything is keyed per page: one two-phase aggregate per (page, ID),
    one per page, and shared IDs from unioning each page's IDs with the
    next page's IDs re-keyed one page back, decided in one aggregate per
    (page, ID), so no page is joined against another row by row.
    """
    key = ["run_id", "feed_id", "page"]
    ids = R.published_records(assignments, fetch_runs).filter(F.col("licence_id").isNotNull())
    per_id = ids.groupBy(*key, "licence_id").agg(F.count(F.lit(1)).alias("n")).cache()
    pages = per_id.groupBy(*key).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
        F.count(F.when(F.col("n") > 1, 1)).alias("repeated_ids"),
        F.min("licence_id").alias("lo_id"), F.max("licence_id").alias("hi_id"))
    nxt = pages.select("run_id", "feed_id", (F.col("page") - 1).alias("page"),
                       F.col("hi_id").alias("next_hi_id"))
    here = per_id.select(*key, "licence_id", F.lit(1).alias("h"), F.lit(0).alias("x"))
    there = per_id.select("run_id", "feed_id", (F.col("page") - 1).alias("page"), "licence_id",
                          F.lit(0).alias("h"), F.lit(1).alias("x"))
    both = here.unionByName(there).groupBy(*key, "licence_id").agg(F.max("h").alias("h"), F.max("x").alias("x"))
    shared = both.filter((F.col("h") == 1) & (F.col("x") == 1)).groupBy(*key).agg(
        F.count(F.lit(1)).alias("shared_ids"))
    out = pages.join(nxt, key, "left").join(shared, key, "left")
    overlap = F.coalesce(F.col("next_hi_id") >= F.col("lo_id"), F.lit(False))
    return out.filter((F.col("repeated_ids") > 0) | overlap).select(
        *key, "rows", "distinct_ids", "repeated_ids", "lo_id", "next_hi_id",
        F.coalesce("shared_ids", F.lit(0).cast("long")).alias("shared_ids"))


def page_drift_by_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_drift_by_run(*_load(spark, data_dir, "assignments", "fetch_runs"))


PAGE_DRIFT_BY_RUN_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
pi AS (SELECT run_id, feed_id, page, licence_id, count(*) AS n FROM pubrec WHERE licence_id IS NOT NULL GROUP BY 1, 2, 3, 4),
b AS (SELECT run_id, feed_id, page, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_ids,
             count(*) FILTER (WHERE n > 1) AS repeated_ids, min(licence_id) AS lo_id, max(licence_id) AS hi_id
      FROM pi GROUP BY 1, 2, 3),
sh AS (SELECT x.run_id, x.feed_id, x.page, count(*) AS shared_ids FROM pi x JOIN pi y
       ON y.run_id = x.run_id AND y.feed_id = x.feed_id AND y.page = x.page + 1 AND y.licence_id = x.licence_id
       GROUP BY 1, 2, 3)
SELECT b.run_id, b.feed_id, b.page, b.rows, b.distinct_ids, b.repeated_ids, b.lo_id, n.hi_id AS next_hi_id,
       coalesce(sh.shared_ids, 0) AS shared_ids
FROM b LEFT JOIN b n ON n.run_id = b.run_id AND n.feed_id = b.feed_id AND n.page = b.page + 1
LEFT JOIN sh ON sh.run_id = b.run_id AND sh.feed_id = b.feed_id AND sh.page = b.page
WHERE b.repeated_ids > 0 OR coalesce(n.hi_id >= b.lo_id, false)"""


# ---------------------------------------------------------------- extra fields

def extra_field_inventory(assignments: DataFrame) -> DataFrame:
    """Top-level keys of ``extra`` per run with how often each is nested, plus
    a null-key row counting rows whose ``extra`` is null or not an object."""
    recs = R.run_records(assignments).select("run_id", X.object_fields("extra").alias("m"))
    keyed = recs.filter(F.col("m").isNotNull()).select("run_id", F.explode("m").alias("key", "value"))
    per_key = keyed.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("rows_with_key"),
        F.count(F.when(X.is_nested("value"), 1)).alias("nested"))
    none = recs.filter(F.col("m").isNull()).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows_with_key")).select(
        "run_id", F.lit(None).cast("string").alias("key"), "rows_with_key",
        F.lit(0).cast("long").alias("nested"))
    return per_key.unionByName(none)


def extra_field_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return extra_field_inventory(*_load(spark, data_dir, "assignments"))


EXTRA_FIELD_INVENTORY_SQL = "WITH " + RUN_RECORDS_SQL + """,
k AS (SELECT run_id, extra, unnest(json_keys(extra)) AS key FROM rec WHERE json_type(extra) = 'OBJECT')
SELECT run_id, key, count(*) AS rows_with_key,
  count(*) FILTER (WHERE json_type(json_extract(extra, '$."' || key || '"')) IN ('OBJECT', 'ARRAY')) AS nested
FROM k GROUP BY run_id, key
UNION ALL
SELECT run_id, NULL, count(*), 0 FROM rec WHERE extra IS NULL OR coalesce(json_type(extra), '') <> 'OBJECT'
GROUP BY run_id"""


def record_extra_fields(assignments: DataFrame) -> DataFrame:
    """Grid position, licence type, power in watts, remarks length and tags
    read from each record's ``extra`` object."""
    parsed = assignments.select("run_id", "licence_id", X.parse_object("extra").alias("v"))
    v = F.col("v")
    return parsed.filter(v.isNotNull()).select(
        "run_id", "licence_id", X.grid_lat(v).alias("lat"), X.grid_lon(v).alias("lon"),
        X.licence_type(v).alias("licence_type"), X.power_watts(v).alias("power_w"),
        X.remarks_chars(v).alias("remarks_chars"), X.tags_text(v).alias("tags"))


def record_extra_fields_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_extra_fields(*_load(spark, data_dir, "assignments"))


RECORD_EXTRA_FIELDS_SQL = """
SELECT run_id, licence_id, CAST(json_extract(extra, '$.gridRef.lat') AS DOUBLE) AS lat,
  CAST(json_extract(extra, '$.gridRef.lon') AS DOUBLE) AS lon,
  json_extract_string(extra, '$.licenceType') AS licence_type,
  CASE WHEN json_extract_string(extra, '$.power.unit') = 'W' THEN CAST(json_extract(extra, '$.power.value') AS DOUBLE) END AS power_w,
  CAST(length(json_extract_string(extra, '$.remarks')) AS INTEGER) AS remarks_chars,
  array_to_string(CAST(json_extract(extra, '$.tags') AS VARCHAR[]), ',') AS tags
FROM assignments WHERE json_type(extra) = 'OBJECT'"""


def licence_type_mix(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Rows and holders per (published run, licence type, power in watts)."""
    recs = R.published_records(assignments, fetch_runs)
    v = X.parse_object("extra")
    typed = recs.select("run_id", "licensee", X.licence_type(v).alias("licence_type"),
                        X.power_watts(v).alias("power_w"))
    per = typed.groupBy("run_id", "licence_type", "power_w", "licensee").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("run_id", "licence_type", "power_w").agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("holders"))


def licence_type_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return licence_type_mix(*_load(spark, data_dir, "assignments", "fetch_runs"))


LICENCE_TYPE_MIX_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
t AS (SELECT run_id, licensee,
  CASE WHEN json_type(extra) = 'OBJECT' THEN json_extract_string(extra, '$.licenceType') END AS licence_type,
  CASE WHEN json_type(extra) = 'OBJECT' AND json_extract_string(extra, '$.power.unit') = 'W'
       THEN CAST(json_extract(extra, '$.power.value') AS DOUBLE) END AS power_w FROM pubrec)
SELECT run_id, licence_type, power_w, count(*) AS rows,
  count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders
FROM t GROUP BY 1, 2, 3"""


def grid_cell_density(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Rows, licences and holders per tenth-of-a-degree cell in the newest
    published run."""
    recs = R.latest_published_records(assignments, fetch_runs)
    v = X.parse_object("extra")
    cells = recs.select("licence_id", "licensee", X.grid_lat(v).alias("lat"), X.grid_lon(v).alias("lon")) \
        .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    cells = cells.select((F.floor(F.col("lat") * 10) / 10).alias("cell_lat"),
                         (F.floor(F.col("lon") * 10) / 10).alias("cell_lon"), "licence_id", "licensee")
    return cells.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("licence_id").alias("licences"),
        (F.count_distinct("licensee") + F.max(F.col("licensee").isNull().cast("int"))).cast("long").alias("holders"))


def grid_cell_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_cell_density(*_load(spark, data_dir, "assignments", "fetch_runs"))


GRID_CELL_DENSITY_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
g AS (SELECT licence_id, licensee, floor(CAST(json_extract(extra, '$.gridRef.lat') AS DOUBLE) * 10) / 10 AS cell_lat,
             floor(CAST(json_extract(extra, '$.gridRef.lon') AS DOUBLE) * 10) / 10 AS cell_lon
      FROM lastrec WHERE json_type(extra) = 'OBJECT'
        AND json_type(extra, '$.gridRef.lat') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
        AND json_type(extra, '$.gridRef.lon') IN ('DOUBLE', 'UBIGINT', 'BIGINT'))
SELECT cell_lat, cell_lon, count(*) AS rows, count(DISTINCT licence_id) AS licences,
  count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders
FROM g GROUP BY 1, 2"""
