"""Per-holder counts, leaderboards and their changes between runs.

Holder names are compared exactly: case and spaces matter, null is a holder
of its own and ``''`` another (the leaderboard alone reads ``''`` as null,
as the published table does).  Every count is a two-phase hash aggregate,
so a holder with a third of all rows is combined inside each task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import empty_to_null, is_fixed_site
from ..functions.time import iso_utc
from ..plans import exports as E
from ..sources import tables
from ..session import bounded_broadcast, work_dir
from . import records as R

# Reference SQL shared by the queries below: each run's latest landing, and
# the published runs (completed, with landed rows) in schedule order.
RUN_RECORDS_SQL = """
latest AS (SELECT run_id, max(landed_at) AS landed_at FROM assignments GROUP BY run_id),
rec AS (SELECT a.* FROM assignments a JOIN latest l ON a.run_id = l.run_id AND a.landed_at = l.landed_at)
"""

PUBLISHED_RUNS_SQL = RUN_RECORDS_SQL + """,
pub AS (SELECT l.run_id, l.landed_at, r.scheduled_at, r.completed_at,
               row_number() OVER (ORDER BY r.scheduled_at, l.run_id) AS seq
        FROM latest l JOIN fetch_runs r ON l.run_id = r.run_id
        WHERE r.completed_at IS NOT NULL),
pubrec AS (SELECT rec.*, pub.seq, pub.scheduled_at FROM rec JOIN pub ON rec.run_id = pub.run_id),
lastrun AS (SELECT run_id FROM pub ORDER BY scheduled_at DESC, run_id DESC LIMIT 1),
lastrec AS (SELECT rec.* FROM rec JOIN lastrun ON rec.run_id = lastrun.run_id)
"""


def _counts(records: DataFrame, name: str = "assignment_count") -> DataFrame:
    return records.groupBy("run_id", "licensee").agg(F.count(F.lit(1)).alias(name))


# ---------------------------------------------------------------- counts

def count_records(assignments: DataFrame) -> DataFrame:
    """Rows of each run's latest landing, copies and mobile rows included."""
    return R.run_records(assignments).groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))


COUNT_RECORDS_SQL = "WITH " + RUN_RECORDS_SQL + """
SELECT run_id, count(*) AS records FROM rec GROUP BY run_id"""


def count_holders(assignments: DataFrame) -> DataFrame:
    """Distinct holder names per run, null counted as one value."""
    per = _counts(R.run_records(assignments))
    return per.groupBy("run_id").agg(F.count(F.lit(1)).alias("holders"))


COUNT_HOLDERS_SQL = "WITH " + RUN_RECORDS_SQL + """
SELECT run_id, count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders
FROM rec GROUP BY run_id"""


def assignments_by_holder(assignments: DataFrame) -> DataFrame:
    """Rows per (run, holder name) in each run's latest landing."""
    return _counts(R.run_records(assignments))


ASSIGNMENTS_BY_HOLDER_SQL = "WITH " + RUN_RECORDS_SQL + """
SELECT run_id, licensee, count(*) AS assignment_count FROM rec GROUP BY run_id, licensee"""


def snapshot_summary(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """One summary per published run: totals, distinct holders, update time."""
    recs = R.published_records(assignments, fetch_runs, ["completed_at"])
    per = recs.groupBy("run_id", "licensee").agg(
        F.count(F.lit(1)).alias("n"), F.max("completed_at").alias("completed_at"))
    out = per.groupBy("run_id").agg(
        F.sum("n").alias("totalLicenses"), F.count(F.lit(1)).alias("uniqueHolders"),
        F.max("completed_at").alias("completed_at"))
    return out.select(
        "run_id", F.col("totalLicenses").cast("long").alias("totalLicenses"),
        F.col("totalLicenses").cast("long").alias("activeAssignments"),
        "uniqueHolders", F.date_trunc("second", "completed_at").alias("lastUpdateUTC"))


SNAPSHOT_SUMMARY_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT p.run_id, count(*) AS totalLicenses, count(*) AS activeAssignments,
       count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS uniqueHolders,
       date_trunc('second', max(r.completed_at)) AS lastUpdateUTC
FROM pubrec p JOIN fetch_runs r ON p.run_id = r.run_id GROUP BY p.run_id"""


# ---------------------------------------------------------------- leaderboards

def leaderboard(records: DataFrame, k: int = 25) -> DataFrame:
    """Top ``k`` non-mobile holders per run with rank.

    ``''`` holders read as null and rows whose location is null, ``''`` or
    exactly ``MOBILE`` are dropped.  Ties are broken by name, null last.
    The rank window runs over one row per (run, holder), and Spark applies
    the ``rank <= k`` limit inside each partition before the final sort.
    """
    fixed = records.filter(is_fixed_site("location")).select(
        "run_id", empty_to_null("licensee").alias("licensee"))
    counted = _counts(fixed)
    order = Window.partitionBy("run_id").orderBy(
        F.col("assignment_count").desc(), F.col("licensee").asc_nulls_last())
    ranked = counted.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select("run_id", "rank", "licensee", "assignment_count")


def top_holders(assignments: DataFrame, fetch_runs: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` holders with most non-mobile rows in the newest published run,
    in rank order (a sort with limit, planned as a single top-k)."""
    recs = R.latest_published_records(assignments, fetch_runs)
    fixed = recs.filter(is_fixed_site("location")).select(empty_to_null("licensee").alias("licensee"))
    counted = fixed.groupBy("licensee").agg(F.count(F.lit(1)).alias("assignment_count"))
    return counted.orderBy(F.col("assignment_count").desc(), F.col("licensee").asc_nulls_last()).limit(k)


TOP_HOLDERS_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT NULLIF(licensee, '') AS licensee, count(*) AS assignment_count FROM lastrec
WHERE location <> '' AND location <> 'MOBILE'
GROUP BY 1 ORDER BY assignment_count DESC, licensee ASC NULLS LAST LIMIT 25"""


def leaderboard_history(assignments: DataFrame, fetch_runs: DataFrame, k: int = 25) -> DataFrame:
    """The top-``k`` leaderboard of every published run."""
    return leaderboard(R.published_records(assignments, fetch_runs), k)


LEADERBOARD_HISTORY_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
c AS (SELECT run_id, NULLIF(licensee, '') AS licensee, count(*) AS assignment_count FROM pubrec
      WHERE location <> '' AND location <> 'MOBILE' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY assignment_count DESC, licensee ASC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT run_id, rank, licensee, assignment_count FROM r WHERE rank <= 25"""


def holder_rank_changes(assignments: DataFrame, fetch_runs: DataFrame, k: int = 25) -> DataFrame:
    """Movement of leading holders between consecutive published runs.

    The current board and the previous run's board (re-keyed to the run that
    follows it) are unioned and combined per (run, holder) in one aggregate;
    a null holder is a grouping key like any other.
    """
    runs = R.published_runs(assignments, fetch_runs).cache()
    board = leaderboard(R.attach_runs(assignments, runs), k)
    nexts = bounded_broadcast(runs.select("run_id", "next_run_id"))
    cur = board.select("run_id", "licensee", F.col("rank").alias("rank"),
                       F.lit(None).cast("int").alias("prev_rank"))
    prev = board.join(nexts, "run_id").filter(F.col("next_run_id").isNotNull()).select(
        F.col("next_run_id").alias("run_id"), "licensee",
        F.lit(None).cast("int").alias("rank"), F.col("rank").alias("prev_rank"))
    both = cur.unionByName(prev).groupBy("run_id", "licensee").agg(
        F.max("rank").alias("rank"), F.max("prev_rank").alias("prev_rank"))
    prevs = bounded_broadcast(runs.select("run_id", "prev_run_id"))
    out = both.join(prevs, "run_id").filter(F.col("prev_run_id").isNotNull())
    return out.select("run_id", "licensee", "prev_run_id", "prev_rank", "rank",
                      (F.col("prev_rank") - F.col("rank")).alias("delta"))


HOLDER_RANK_CHANGES_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
c AS (SELECT run_id, NULLIF(licensee, '') AS licensee, count(*) AS n FROM pubrec
      WHERE location <> '' AND location <> 'MOBILE' GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY run_id ORDER BY n DESC, licensee ASC NULLS LAST) AS INTEGER) AS rank FROM c),
b AS (SELECT run_id, licensee, rank FROM r WHERE rank <= 25),
pairs AS (SELECT p.run_id, q.run_id AS prev_run_id FROM pub p JOIN pub q ON q.seq = p.seq - 1),
keys AS (SELECT pairs.run_id, pairs.prev_run_id, b.licensee FROM pairs JOIN b ON b.run_id = pairs.run_id
         UNION SELECT pairs.run_id, pairs.prev_run_id, b.licensee FROM pairs JOIN b ON b.run_id = pairs.prev_run_id)
SELECT k.run_id, k.licensee, k.prev_run_id, bp.rank AS prev_rank, bc.rank AS rank, bp.rank - bc.rank AS delta
FROM keys k
LEFT JOIN b bc ON bc.run_id = k.run_id AND bc.licensee IS NOT DISTINCT FROM k.licensee
LEFT JOIN b bp ON bp.run_id = k.prev_run_id AND bp.licensee IS NOT DISTINCT FROM k.licensee"""


# ---------------------------------------------------------------- concentration and trends

def holder_concentration(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Shares of the 1, 3 and 25 largest holders and the Herfindahl index
    per published run, all locations included.

    Totals, holder counts and the sum of squares are plain aggregates over
    the per-(run, holder) counts.  The largest holders come from a
    ``row_number() <= 25`` filter, which Spark plans as a partial top-25
    per task before the shuffle, so no task sorts all holders of a run.
    """
    counts = _counts(R.published_records(assignments, fetch_runs), "n").cache()
    sums = counts.groupBy("run_id").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("holders"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("sq"))
    order = Window.partitionBy("run_id").orderBy(F.col("n").desc(), F.col("licensee").asc_nulls_last())
    top = counts.withColumn("r", F.row_number().over(order)).filter(F.col("r") <= 25).groupBy("run_id").agg(
        F.sum(F.when(F.col("r") <= 1, F.col("n")).otherwise(0)).alias("t1"),
        F.sum(F.when(F.col("r") <= 3, F.col("n")).otherwise(0)).alias("t3"),
        F.sum("n").alias("t25"))
    per = sums.join(top, "run_id")
    rec = F.col("records").cast("double")
    return per.select(
        "run_id", F.col("records").cast("long").alias("records"), "holders",
        (F.col("t1") / rec).alias("share_top1"), (F.col("t3") / rec).alias("share_top3"),
        (F.col("t25") / rec).alias("share_top25"), (F.col("sq") / (rec * rec)).alias("hhi"))


HOLDER_CONCENTRATION_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
c AS (SELECT run_id, licensee, count(*) AS n FROM pubrec GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC) AS rk FROM c)
SELECT run_id, CAST(sum(n) AS BIGINT) AS records, count(*) AS holders,
       sum(CASE WHEN rk <= 1 THEN n ELSE 0 END) / sum(n) AS share_top1,
       sum(CASE WHEN rk <= 3 THEN n ELSE 0 END) / sum(n) AS share_top3,
       sum(CASE WHEN rk <= 25 THEN n ELSE 0 END) / sum(n) AS share_top25,
       sum(CAST(n AS DOUBLE) * n) / (CAST(sum(n) AS DOUBLE) * sum(n)) AS hhi
FROM r GROUP BY run_id"""


def _shift_to_next(counts: DataFrame, runs: DataFrame) -> DataFrame:
    """Re-key per-run rows to the following published run."""
    nexts = bounded_broadcast(runs.select("run_id", "next_run_id"))
    return counts.join(nexts, "run_id").filter(F.col("next_run_id").isNotNull()) \
        .drop("run_id").withColumnRenamed("next_run_id", "run_id")


def holder_count_trend(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Rows per holder in every published run with the change from the
    previous run, for holders present in either."""
    runs = R.published_runs(assignments, fetch_runs).cache()
    counts = _counts(R.attach_runs(assignments, runs), "n")
    cur = counts.select("run_id", "licensee", F.col("n").alias("cur"), F.lit(None).cast("long").alias("prv"))
    prev = _shift_to_next(counts, runs).select(
        "run_id", "licensee", F.lit(None).cast("long").alias("cur"), F.col("n").alias("prv"))
    both = cur.unionByName(prev).groupBy("run_id", "licensee").agg(
        F.max("cur").alias("cur"), F.max("prv").alias("prv"))
    firsts = bounded_broadcast(runs.select("run_id", F.col("prev_run_id").isNull().alias("first")))
    out = both.join(firsts, "run_id")
    count = F.coalesce("cur", F.lit(0)).cast("long")
    prev_count = F.when(F.col("first"), F.lit(None).cast("long")).otherwise(F.coalesce("prv", F.lit(0)))
    return out.select("run_id", "licensee", count.alias("count"), prev_count.alias("prev_count"),
                      (count - prev_count).alias("change"))


HOLDER_COUNT_TREND_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
c AS (SELECT p.run_id, p.seq, licensee, count(*) AS n FROM pubrec p GROUP BY 1, 2, 3),
keys AS (SELECT run_id, seq, licensee FROM c
         UNION SELECT q.run_id, q.seq, c.licensee FROM c JOIN pub q ON q.seq = c.seq + 1)
SELECT k.run_id, k.licensee, coalesce(cc.n, 0) AS count,
       CASE WHEN k.seq = 1 THEN NULL ELSE coalesce(cp.n, 0) END AS prev_count,
       coalesce(cc.n, 0) - CASE WHEN k.seq = 1 THEN NULL ELSE coalesce(cp.n, 0) END AS change
FROM keys k
LEFT JOIN c cc ON cc.seq = k.seq AND cc.licensee IS NOT DISTINCT FROM k.licensee
LEFT JOIN c cp ON cp.seq = k.seq - 1 AND cp.licensee IS NOT DISTINCT FROM k.licensee"""


def holder_share_trend(assignments: DataFrame, fetch_runs: DataFrame, k: int = 25) -> DataFrame:
    """Share of non-mobile rows of every leading holder in each published run.

    A leading holder is one that reaches the top ``k`` of any run's
    leaderboard (same rules: ``''`` reads as null, unknown and ``MOBILE``
    locations dropped).  Per run it is present in: its rows, the run's
    non-mobile rows, its share, the change against the previous published
    run (a holder absent there had share 0; null for the first run), and
    whether this is the run of its largest absolute change (ties go to the
    earlier run).

    Counting is the two-phase per (run, holder) aggregate; the leading set
    is at most ``k`` holders per run and is broadcast after a size check,
    and the windows run over that small per-holder series only.
    """
    runs = R.published_runs(assignments, fetch_runs).cache()
    fixed = R.attach_runs(assignments, runs).filter(is_fixed_site("location")).select(
        "run_id", empty_to_null("licensee").alias("licensee"))
    counts = _counts(fixed).cache()
    order = Window.partitionBy("run_id").orderBy(
        F.col("assignment_count").desc(), F.col("licensee").asc_nulls_last())
    leading = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k) \
        .select(F.col("licensee").alias("lead")).distinct()
    series = counts.join(bounded_broadcast(leading), F.col("licensee").eqNullSafe(F.col("lead")),
                         "left_semi")
    totals = bounded_broadcast(counts.groupBy("run_id").agg(
        F.sum("assignment_count").cast("long").alias("fixed_rows")))
    shares = series.join(totals, "run_id").withColumn(
        "share", F.col("assignment_count") / F.col("fixed_rows").cast("double"))
    cur = shares.select("run_id", "licensee", "assignment_count", "fixed_rows", "share",
                        F.lit(None).cast("double").alias("prev_share"))
    prev = _shift_to_next(shares.select("run_id", "licensee", "share"), runs).select(
        "run_id", "licensee", F.lit(None).cast("long").alias("assignment_count"),
        F.lit(None).cast("long").alias("fixed_rows"), F.lit(None).cast("double").alias("share"),
        F.col("share").alias("prev_share"))
    both = cur.unionByName(prev).groupBy("run_id", "licensee").agg(
        *[F.max(c).alias(c) for c in ("assignment_count", "fixed_rows", "share", "prev_share")])
    links = bounded_broadcast(runs.select("run_id", "seq", "prev_run_id"))
    present = both.filter(F.col("share").isNotNull()).join(links, "run_id")
    change = F.when(F.col("prev_run_id").isNotNull(),
                    F.col("share") - F.coalesce("prev_share", F.lit(0.0)))
    with_change = present.withColumn("share_change", change)
    biggest = Window.partitionBy("licensee").orderBy(
        F.abs("share_change").desc_nulls_last(), F.col("seq").asc())
    largest = F.col("share_change").isNotNull() & (F.row_number().over(biggest) == 1)
    return with_change.select("run_id", "licensee", "assignment_count", "fixed_rows", "share",
                              "prev_run_id", "share_change", largest.alias("largest_change"))


HOLDER_SHARE_TREND_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
c AS (SELECT run_id, NULLIF(licensee, '') AS licensee, count(*) AS n FROM pubrec
      WHERE location <> '' AND location <> 'MOBILE' GROUP BY 1, 2),
t AS (SELECT run_id, CAST(sum(n) AS BIGINT) AS fixed_rows FROM c GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY n DESC, licensee ASC NULLS LAST) AS rk FROM c),
lead AS (SELECT DISTINCT licensee FROM r WHERE rk <= 25),
pp AS (SELECT p.run_id, p.seq, q.run_id AS prev_run_id FROM pub p LEFT JOIN pub q ON q.seq = p.seq - 1),
s AS (SELECT c.run_id, pp.seq, c.licensee, c.n, t.fixed_rows, c.n / t.fixed_rows AS share, pp.prev_run_id
      FROM c JOIN t USING (run_id) JOIN pp USING (run_id)
      WHERE EXISTS (SELECT 1 FROM lead WHERE lead.licensee IS NOT DISTINCT FROM c.licensee)),
d AS (SELECT s.*, CASE WHEN s.prev_run_id IS NULL THEN NULL ELSE s.share - coalesce(q.share, 0) END AS share_change
      FROM s LEFT JOIN s q ON q.run_id = s.prev_run_id AND q.licensee IS NOT DISTINCT FROM s.licensee)
SELECT run_id, licensee, n AS assignment_count, fixed_rows, share, prev_run_id, share_change,
  share_change IS NOT NULL AND row_number() OVER (PARTITION BY licensee ORDER BY abs(share_change) DESC NULLS LAST, seq) = 1
    AS largest_change
FROM d"""


def new_and_departed_holders(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Holders new in a published run, or gone from it, against the run before."""
    runs = R.published_runs(assignments, fetch_runs).cache()
    counts = _counts(R.attach_runs(assignments, runs), "n")
    cur = counts.select("run_id", "licensee", F.col("n").alias("cur"), F.lit(None).cast("long").alias("prv"))
    prev = _shift_to_next(counts, runs).select(
        "run_id", "licensee", F.lit(None).cast("long").alias("cur"), F.col("n").alias("prv"))
    both = cur.unionByName(prev).groupBy("run_id", "licensee").agg(
        F.max("cur").alias("cur"), F.max("prv").alias("prv"))
    has_prev = bounded_broadcast(runs.filter(F.col("prev_run_id").isNotNull()).select("run_id"))
    both = both.join(has_prev, "run_id", "left_semi")
    change = F.when(F.col("prv").isNull(), "new").when(F.col("cur").isNull(), "gone")
    return both.select("run_id", "licensee", change.alias("change"),
                       F.coalesce("cur", "prv").alias("records")).filter(F.col("change").isNotNull())


NEW_AND_DEPARTED_HOLDERS_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
c AS (SELECT p.run_id, p.seq, licensee, count(*) AS n FROM pubrec p GROUP BY 1, 2, 3)
SELECT cc.run_id, cc.licensee, 'new' AS change, cc.n AS records FROM c cc
WHERE cc.seq > 1 AND NOT EXISTS (SELECT 1 FROM c cp WHERE cp.seq = cc.seq - 1 AND cp.licensee IS NOT DISTINCT FROM cc.licensee)
UNION ALL
SELECT q.run_id, cp.licensee, 'gone', cp.n FROM c cp JOIN pub q ON q.seq = cp.seq + 1
WHERE NOT EXISTS (SELECT 1 FROM c cc WHERE cc.seq = cp.seq + 1 AND cc.licensee IS NOT DISTINCT FROM cp.licensee)"""


# ---------------------------------------------------------------- per-holder profiles

def mobile_share_by_holder(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Total, mobile, fixed-site and unknown-location rows per holder in the
    newest published run."""
    recs = R.latest_published_records(assignments, fetch_runs)
    loc = F.col("location")
    out = recs.groupBy("licensee").agg(
        F.count(F.lit(1)).alias("total"),
        F.count(F.when(loc == "MOBILE", 1)).alias("mobile"),
        F.count(F.when(is_fixed_site(loc), 1)).alias("fixed"))
    return out.select("licensee", "total", "mobile", "fixed",
                      (F.col("total") - F.col("mobile") - F.col("fixed")).alias("unknown"),
                      (F.col("mobile") / F.col("total")).alias("mobile_share"))


MOBILE_SHARE_BY_HOLDER_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT licensee, count(*) AS total,
       count(*) FILTER (WHERE location = 'MOBILE') AS mobile,
       count(*) FILTER (WHERE location <> '' AND location <> 'MOBILE') AS fixed,
       count(*) FILTER (WHERE location IS NULL OR location = '') AS unknown,
       count(*) FILTER (WHERE location = 'MOBILE') / count(*) AS mobile_share
FROM lastrec GROUP BY licensee"""


def suppressed_by_holder(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Suppressed, open and unknown rows per (published run, holder)."""
    recs = R.published_records(assignments, fetch_runs)
    s = F.col("suppressed")
    return recs.groupBy("run_id", "licensee").agg(
        F.count(F.when(s, 1)).alias("suppressed"),
        F.count(F.when(~s, 1)).alias("open"),
        F.count(F.when(s.isNull(), 1)).alias("unknown"))


SUPPRESSED_BY_HOLDER_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT run_id, licensee, count(*) FILTER (WHERE suppressed) AS suppressed,
       count(*) FILTER (WHERE NOT suppressed) AS open, count(*) FILTER (WHERE suppressed IS NULL) AS unknown
FROM pubrec GROUP BY run_id, licensee"""


def holder_portfolio(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Licences, channels, sites and frequency span per holder in the newest
    published run."""
    recs = R.latest_published_records(assignments, fetch_runs)
    site = F.when(is_fixed_site("location"), F.col("location"))
    return recs.groupBy("licensee").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("licence_id").alias("licences"),
        F.count_distinct("channel").alias("channels"),
        F.count_distinct(site).alias("sites"),
        F.min("frequency").alias("min_frequency"), F.max("frequency").alias("max_frequency"),
        F.count(F.when(F.col("suppressed"), 1)).alias("suppressed"))


HOLDER_PORTFOLIO_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT licensee, count(*) AS records, count(DISTINCT licence_id) AS licences, count(DISTINCT channel) AS channels,
       count(DISTINCT CASE WHEN location <> '' AND location <> 'MOBILE' THEN location END) AS sites,
       min(frequency) AS min_frequency, max(frequency) AS max_frequency,
       count(*) FILTER (WHERE suppressed) AS suppressed
FROM lastrec GROUP BY licensee"""


# ---------------------------------------------------------------- jobs over stored tables

def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [tables.load(spark, data_dir, n) for n in names]


def count_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_records(*_tables(spark, data_dir, "assignments"))


def count_holders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_holders(*_tables(spark, data_dir, "assignments"))


def assignments_by_holder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignments_by_holder(*_tables(spark, data_dir, "assignments"))


def export_snapshot_summary(summary: DataFrame, path: str) -> None:
    """One JSON object per run, the update time as ISO text with ``+00:00``."""
    E.export_summary(summary.withColumn("lastUpdateUTC", iso_utc("lastUpdateUTC")), path)


def snapshot_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the summary of every published run as JSON into a new folder
    and returns the summaries (one small row per run, cached for both)."""
    summary = snapshot_summary(*_tables(spark, data_dir, "assignments", "fetch_runs")).cache()
    export_snapshot_summary(summary, work_dir(spark, "summary"))
    return summary


def export_top_holders(top: DataFrame, path: str) -> None:
    """The leaderboard as CSV with a header, in rank order.  ``top`` has at
    most ``k`` rows, so the rank window over all of them is bounded."""
    order = Window.orderBy(F.col("assignment_count").desc(), F.col("licensee").asc_nulls_last())
    E.export_leaderboard(top.withColumn("rank", F.row_number().over(order)), path)


def top_holders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the leaderboard CSV into a new folder and returns the
    leaderboard (at most k rows, cached for both)."""
    top = top_holders(*_tables(spark, data_dir, "assignments", "fetch_runs")).cache()
    export_top_holders(top, work_dir(spark, "leaderboard"))
    return top


def leaderboard_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboard_history(*_tables(spark, data_dir, "assignments", "fetch_runs"))


def holder_rank_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_rank_changes(*_tables(spark, data_dir, "assignments", "fetch_runs"))


def holder_concentration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_concentration(*_tables(spark, data_dir, "assignments", "fetch_runs"))


def holder_count_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_count_trend(*_tables(spark, data_dir, "assignments", "fetch_runs"))


def holder_share_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_share_trend(*_tables(spark, data_dir, "assignments", "fetch_runs"))


def new_and_departed_holders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_and_departed_holders(*_tables(spark, data_dir, "assignments", "fetch_runs"))


def mobile_share_by_holder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mobile_share_by_holder(*_tables(spark, data_dir, "assignments", "fetch_runs"))


def suppressed_by_holder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return suppressed_by_holder(*_tables(spark, data_dir, "assignments", "fetch_runs"))


def holder_portfolio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_portfolio(*_tables(spark, data_dir, "assignments", "fetch_runs"))
