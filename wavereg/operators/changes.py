"""Changes between consecutive published runs, per licence.

Consecutive-run comparisons never join a run against the next one row by
row.  Instead each run's per-licence rows are unioned with the previous
run's rows re-keyed to the following run (and, where needed, the next
run's rows re-keyed backwards), and one aggregate per (run, licence)
decides what changed.  That is a single shuffle on a well-spread key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bounded_broadcast
from ..sources import tables
from . import records as R
from .holders import PUBLISHED_RUNS_SQL

ATTRIBUTES = ["licensee", "channel", "frequency", "location", "status", "suppressed"]
DIFF_FIELDS = ["licence_number", "licensee", "channel", "frequency", "location", "status",
               "txrx", "suppressed", "extra"]


def _load(spark, data_dir, *names):
    return [tables.load(spark, data_dir, n) for n in names]


def _rekey(df: DataFrame, runs: DataFrame, target: str) -> DataFrame:
    """Move per-run rows to the run named by ``target`` (next or previous)."""
    m = bounded_broadcast(runs.select("run_id", target))
    return df.join(m, "run_id").filter(F.col(target).isNotNull()) \
        .drop("run_id").withColumnRenamed(target, "run_id")


def licence_sets(assignments: DataFrame, fetch_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(published runs, distinct (run_id, licence_id) of their records)."""
    runs = R.published_runs(assignments, fetch_runs).cache()
    sets = R.attach_runs(assignments, runs).filter(F.col("licence_id").isNotNull()) \
        .select("run_id", "licence_id").distinct()
    return runs, sets


def licence_churn(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Licences added, removed and kept against the previous published run."""
    runs, sets = licence_sets(assignments, fetch_runs)
    cur = sets.select("run_id", "licence_id", F.lit(1).alias("c"), F.lit(0).alias("p"))
    prev = _rekey(sets, runs, "next_run_id").select("run_id", "licence_id", F.lit(0).alias("c"),
                                                    F.lit(1).alias("p"))
    both = cur.unionByName(prev).groupBy("run_id", "licence_id").agg(
        F.max("c").alias("c"), F.max("p").alias("p"))
    per = both.groupBy("run_id").agg(
        F.count(F.when((F.col("c") == 1) & (F.col("p") == 0), 1)).alias("added"),
        F.count(F.when((F.col("c") == 0) & (F.col("p") == 1), 1)).alias("removed"),
        F.count(F.when((F.col("c") == 1) & (F.col("p") == 1), 1)).alias("kept"))
    pairs = bounded_broadcast(runs.filter(F.col("prev_run_id").isNotNull()).select("run_id", "prev_run_id"))
    out = pairs.join(per, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select("run_id", "prev_run_id", F.coalesce("added", zero).alias("added"),
                      F.coalesce("removed", zero).alias("removed"), F.coalesce("kept", zero).alias("kept"))


def licence_churn_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return licence_churn(*_load(spark, data_dir, "assignments", "fetch_runs"))


LICENCE_SETS_SQL = PUBLISHED_RUNS_SQL + """,
s AS (SELECT DISTINCT run_id, seq, licence_id FROM pubrec WHERE licence_id IS NOT NULL),
pairs AS (SELECT p.run_id, p.seq, q.run_id AS prev_run_id FROM pub p JOIN pub q ON q.seq = p.seq - 1)
"""

LICENCE_CHURN_SQL = "WITH " + LICENCE_SETS_SQL + """
SELECT pairs.run_id, prev_run_id,
  (SELECT count(*) FROM s a WHERE a.seq = pairs.seq AND NOT EXISTS (SELECT 1 FROM s b WHERE b.seq = pairs.seq - 1 AND b.licence_id = a.licence_id)) AS added,
  (SELECT count(*) FROM s b WHERE b.seq = pairs.seq - 1 AND NOT EXISTS (SELECT 1 FROM s a WHERE a.seq = pairs.seq AND b.licence_id = a.licence_id)) AS removed,
  (SELECT count(*) FROM s a JOIN s b ON a.licence_id = b.licence_id WHERE a.seq = pairs.seq AND b.seq = pairs.seq - 1) AS kept
FROM pairs"""


def skipped_records(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Licences absent from a published run but present in the runs just
    before and after it."""
    runs, sets = licence_sets(assignments, fetch_runs)
    cur = sets.select("run_id", "licence_id", F.lit(1).alias("c"), F.lit(0).alias("p"), F.lit(0).alias("n"))
    prev = _rekey(sets, runs, "next_run_id").select("run_id", "licence_id", F.lit(0).alias("c"),
                                                    F.lit(1).alias("p"), F.lit(0).alias("n"))
    nxt = _rekey(sets, runs, "prev_run_id").select("run_id", "licence_id", F.lit(0).alias("c"),
                                                   F.lit(0).alias("p"), F.lit(1).alias("n"))
    both = cur.unionByName(prev).unionByName(nxt).groupBy("run_id", "licence_id").agg(
        F.max("c").alias("c"), F.max("p").alias("p"), F.max("n").alias("n"))
    hits = both.filter((F.col("c") == 0) & (F.col("p") == 1) & (F.col("n") == 1))
    links = bounded_broadcast(runs.select("run_id", "prev_run_id", "next_run_id"))
    return hits.join(links, "run_id").select("run_id", "licence_id", "prev_run_id", "next_run_id")


def skipped_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return skipped_records(*_load(spark, data_dir, "assignments", "fetch_runs"))


SKIPPED_RECORDS_SQL = "WITH " + LICENCE_SETS_SQL + """
SELECT m.run_id, a.licence_id, a.run_id AS prev_run_id, c.run_id AS next_run_id
FROM pub m JOIN s a ON a.seq = m.seq - 1 JOIN s c ON c.seq = m.seq + 1 AND c.licence_id = a.licence_id
WHERE NOT EXISTS (SELECT 1 FROM s b WHERE b.seq = m.seq AND b.licence_id = a.licence_id)"""


def licence_holders(assignments: DataFrame, runs: DataFrame, columns: list[str]) -> DataFrame:
    """Per (published run, licence) the chosen row's ``columns``: the row
    with the smallest (feed_id, page, pos) of the run's latest landing."""
    return R.first_row_per_licence(R.attach_runs(assignments, runs), columns)


def holder_transfers(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Licences whose holder differs from the previous published run (exact
    text, null equal to null)."""
    runs = R.published_runs(assignments, fetch_runs).cache()
    held = licence_holders(assignments, runs, ["licensee"])
    cur = held.select("run_id", "licence_id", F.struct("licensee").alias("c"),
                      F.lit(None).cast("struct<licensee:string>").alias("p"))
    prev = _rekey(held, runs, "next_run_id").select(
        "run_id", "licence_id", F.lit(None).cast("struct<licensee:string>").alias("c"),
        F.struct("licensee").alias("p"))
    both = cur.unionByName(prev).groupBy("run_id", "licence_id").agg(
        F.max("c").alias("c"), F.max("p").alias("p"))
    moved = both.filter(F.col("c").isNotNull() & F.col("p").isNotNull()
                        & ~F.col("c.licensee").eqNullSafe(F.col("p.licensee")))
    prevs = bounded_broadcast(runs.select("run_id", "prev_run_id"))
    return moved.join(prevs, "run_id").select(
        "run_id", "licence_id", "prev_run_id", F.col("p.licensee").alias("from_holder"),
        F.col("c.licensee").alias("to_holder"))


def holder_transfers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return holder_transfers(*_load(spark, data_dir, "assignments", "fetch_runs"))


FIRST_ROWS_SQL = PUBLISHED_RUNS_SQL + """,
fr0 AS (SELECT run_id, seq, licence_id,
               arg_min({'licensee': licensee, 'channel': channel, 'frequency': frequency, 'location': location,
                        'status': status, 'suppressed': suppressed}, (feed_id, page, pos)) AS r
FROM pubrec WHERE licence_id IS NOT NULL GROUP BY run_id, seq, licence_id),
fr AS (SELECT run_id, seq, licence_id, r.licensee AS licensee, r.channel AS channel, r.frequency AS frequency,
              r.location AS location, r.status AS status, r.suppressed AS suppressed FROM fr0)
"""

HOLDER_TRANSFERS_SQL = "WITH " + FIRST_ROWS_SQL + """
SELECT a.run_id, a.licence_id, b.run_id AS prev_run_id, b.licensee AS from_holder, a.licensee AS to_holder
FROM fr a JOIN fr b ON b.seq = a.seq - 1 AND b.licence_id = a.licence_id
WHERE a.licensee IS DISTINCT FROM b.licensee"""


def licence_presence(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """First and last published run, runs present and most copies in one run,
    per licence."""
    runs = R.published_runs(assignments, fetch_runs)
    recs = R.attach_runs(assignments, runs, ["seq"]).filter(F.col("licence_id").isNotNull())
    per = recs.groupBy("licence_id", "run_id", "seq").agg(F.count(F.lit(1)).alias("n"))
    return per.groupBy("licence_id").agg(
        F.min_by("run_id", "seq").alias("first_run"), F.max_by("run_id", "seq").alias("last_run"),
        F.count(F.lit(1)).alias("runs_present"), F.max("n").alias("max_copies"))


def licence_presence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return licence_presence(*_load(spark, data_dir, "assignments", "fetch_runs"))


LICENCE_PRESENCE_SQL = "WITH " + PUBLISHED_RUNS_SQL + """,
c AS (SELECT licence_id, run_id, seq, count(*) AS n FROM pubrec WHERE licence_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT licence_id, arg_min(run_id, seq) AS first_run, arg_max(run_id, seq) AS last_run,
       count(*) AS runs_present, max(n) AS max_copies FROM c GROUP BY licence_id"""


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def run_record_diff(assignments: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Field-level differences per licence between two runs' latest landings."""
    chosen = assignments.filter(F.col("run_id").isin(run_a, run_b))
    rows = R.first_row_per_licence(R.run_records(chosen), DIFF_FIELDS)
    tagged = rows.select("licence_id",
                         F.when(F.col("run_id") == run_a, F.struct(*DIFF_FIELDS)).alias("a"),
                         F.when(F.col("run_id") == run_b, F.struct(*DIFF_FIELDS)).alias("b"))
    both = tagged.groupBy("licence_id").agg(F.max("a").alias("a"), F.max("b").alias("b"))
    names = [F.when(~_same(F.col(f"a.{f}"), F.col(f"b.{f}")), F.lit(f)) for f in DIFF_FIELDS]
    changed = F.concat_ws(",", *names)
    change = (F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed")
              .when(changed != "", "changed").otherwise("same"))
    return both.select("licence_id", change.alias("change"),
                       F.when(change == "changed", changed).otherwise(F.lit("")).alias("changed_fields"))


def last_two_published(assignments: DataFrame, fetch_runs: DataFrame) -> tuple[int, int]:
    """Run IDs of the two newest published runs (older first)."""
    runs = R.published_runs(assignments, fetch_runs).orderBy(F.col("seq").desc()).limit(2).collect()
    ids = [r["run_id"] for r in runs]
    return (ids[1], ids[0]) if len(ids) == 2 else (ids[0], ids[0])


def run_record_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Differences between the two newest published runs."""
    a, r = _load(spark, data_dir, "assignments", "fetch_runs")
    older, newer = last_two_published(a, r)
    return run_record_diff(a, older, newer)


def shared_licence_numbers(assignments: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Licence numbers carried by two or more licence IDs in the newest
    published run, with their holders and ID range."""
    recs = R.latest_published_records(assignments, fetch_runs).filter(
        F.col("licence_number").isNotNull() & F.col("licence_id").isNotNull())
    per = recs.groupBy("licence_number").agg(
        F.count_distinct("licence_id").alias("ids"),
        (F.count_distinct("licensee") + F.max(F.col("licensee").isNull().cast("int"))).cast("long").alias("holders"),
        F.min("licence_id").alias("min_id"), F.max("licence_id").alias("max_id"))
    return per.filter(F.col("ids") >= 2)


def shared_licence_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shared_licence_numbers(*_load(spark, data_dir, "assignments", "fetch_runs"))


SHARED_LICENCE_NUMBERS_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT licence_number, count(DISTINCT licence_id) AS ids,
  count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders,
  min(licence_id) AS min_id, max(licence_id) AS max_id
FROM lastrec WHERE licence_number IS NOT NULL AND licence_id IS NOT NULL
GROUP BY licence_number HAVING count(DISTINCT licence_id) >= 2"""

RUN_RECORD_DIFF_SQL_TEMPLATE = "WITH " + PUBLISHED_RUNS_SQL + """,
fr AS (SELECT run_id, licence_id, arg_min({'licence_number': licence_number, 'licensee': licensee, 'channel': channel, 'frequency': frequency,
              'location': location, 'status': status, 'txrx': txrx, 'suppressed': suppressed, 'extra': extra},
              (feed_id, page, pos)) AS r FROM rec WHERE licence_id IS NOT NULL AND run_id IN ({a}, {b}) GROUP BY 1, 2),
x AS (SELECT coalesce(a.licence_id, b.licence_id) AS licence_id, a.r AS ra, b.r AS rb
      FROM (SELECT * FROM fr WHERE run_id = {a}) a FULL JOIN (SELECT * FROM fr WHERE run_id = {b}) b ON a.licence_id = b.licence_id),
d AS (SELECT licence_id, ra, rb, concat_ws(',',
   CASE WHEN ra.licence_number IS DISTINCT FROM rb.licence_number THEN 'licence_number' END,
   CASE WHEN ra.licensee IS DISTINCT FROM rb.licensee THEN 'licensee' END,
   CASE WHEN ra.channel IS DISTINCT FROM rb.channel THEN 'channel' END,
   CASE WHEN ra.frequency IS DISTINCT FROM rb.frequency THEN 'frequency' END,
   CASE WHEN ra.location IS DISTINCT FROM rb.location THEN 'location' END,
   CASE WHEN ra.status IS DISTINCT FROM rb.status THEN 'status' END,
   CASE WHEN ra.txrx IS DISTINCT FROM rb.txrx THEN 'txrx' END,
   CASE WHEN ra.suppressed IS DISTINCT FROM rb.suppressed THEN 'suppressed' END,
   CASE WHEN ra.extra IS DISTINCT FROM rb.extra THEN 'extra' END) AS f FROM x)
SELECT licence_id, CASE WHEN ra IS NULL THEN 'added' WHEN rb IS NULL THEN 'removed' WHEN f <> '' THEN 'changed' ELSE 'same' END AS change,
  CASE WHEN ra IS NOT NULL AND rb IS NOT NULL THEN f ELSE '' END AS changed_fields FROM d"""


# The two newest published runs, as the job compares them.
RUN_RECORD_DIFF_SQL = RUN_RECORD_DIFF_SQL_TEMPLATE.replace(
    "{a}", "(SELECT run_id FROM pub ORDER BY seq DESC LIMIT 1 OFFSET 1)").replace(
    "{b}", "(SELECT run_id FROM pub ORDER BY seq DESC LIMIT 1)")
