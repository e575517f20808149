"""Publishing a run's records: exports, the licences table, the snapshot
history and a refresh that resumes after a stop."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.extra import number
from ..functions.text import SILVER_COLUMNS, field_text, silver_text_columns
from ..operators import records as R
from ..session import bounded_broadcast, kept, work_dir
from ..sources import replies as P
from ..sources import tables
from ..sources.ledger import Ledger, read_folders, step_folder
from . import exports as E
from ..operators.fetches import PARSED_REPLIES_SQL
from ..operators.holders import PUBLISHED_RUNS_SQL
from .refresh import bronze_records, complete_runs, incomplete_pairs, page_selection

ITEM_JSON_KEYS = ["licenceID", "licenceNumber", "licensee", "channel", "frequency", "location",
                  "status", "txrx", "suppressed"]


def _newest_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    a, r = (tables.load(spark, data_dir, n) for n in ("assignments", "fetch_runs"))
    return R.latest_published_records(a, r)


# ---------------------------------------------------------------- silver exports

def export_silver_csv(records: DataFrame, path: str) -> None:
    """The nine text columns with a header, in feed, page and position order."""
    ordered = records.orderBy("feed_id", "page", "pos").select(
        *[field_text(src, F.col(src)).alias(out) for out, src in SILVER_COLUMNS])
    E.export_csv(ordered, path)


def export_silver_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the newest published run and returns the file read back."""
    out = work_dir(spark, "silver-csv")
    export_silver_csv(_newest_run_records(spark, data_dir), out)
    return E.read_csv_text(spark, out)


def silver_json(records: DataFrame, *columns: str) -> DataFrame:
    """One JSON text per record: the nine item keys (nulls kept) plus every
    key of ``extra``; beside it the named columns."""
    fields = [(key, F.col(src)) for key, (_, src) in zip(ITEM_JSON_KEYS, SILVER_COLUMNS)]
    return records.select(*columns, E.record_json(fields, F.col("extra")).alias("value"))


def export_silver_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the newest published run as JSON Lines and returns, per object
    read back, its licence ID, holder, key count and extra keys."""
    out = work_dir(spark, "silver-json")
    E.export_json_lines(silver_json(_newest_run_records(spark, data_dir)), out)
    objs = E.read_json_objects(spark, out)
    keys = F.map_keys("obj")
    extra = F.array_sort(F.filter(keys, lambda k: ~k.isin(*ITEM_JSON_KEYS)))
    return objs.select(
        F.try_variant_get(F.col("obj")["licenceID"], "$", "bigint").alias("licence_id"),
        F.try_variant_get(F.col("obj")["licensee"], "$", "string").alias("licensee"),
        F.size(keys).cast("int").alias("n_keys"), F.array_join(extra, ",").alias("extra_keys"))


EXPORT_SILVER_CSV_SQL_TEMPLATE = """
SELECT NULLIF(CAST(licence_id AS VARCHAR), '') AS licenceId, NULLIF(CAST(licence_number AS VARCHAR), '') AS licenceNumber,
NULLIF(licensee, '') AS licensee, NULLIF(channel, '') AS channel,
regexp_replace(CAST(frequency AS VARCHAR), '\\.0$', '') AS frequency,
NULLIF(location, '') AS location, NULLIF(status, '') AS status, NULLIF(txrx, '') AS txrx,
CAST(suppressed AS VARCHAR) AS suppressed FROM {records}"""


# ---------------------------------------------------------------- licences table

def load_licences_table(records: DataFrame, path: str, name: str = "licences") -> DataFrame:
    """Create or wholly replace the licences table from a run's records."""
    return E.replace_table(records.select(*silver_text_columns()), name, path)


def load_licences_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads an older run first, then the newest published run, which must
    replace it; returns the table's contents."""
    a, r = (tables.load(spark, data_dir, n) for n in ("assignments", "fetch_runs"))
    runs = R.published_runs(a, r).orderBy("seq").select("run_id").collect()
    path = work_dir(spark, "licences-table") + "/licences"
    if len(runs) > 1:
        load_licences_table(R.run_landing_records(a, runs[0][0]), path)
    load_licences_table(R.latest_published_records(a, r), path)
    return spark.table("licences")


# ---------------------------------------------------------------- snapshot history

HISTORY_KEY = ["run_id", "feed_id", "page", "pos"]


def deliver(history_path: str, landing_rows: DataFrame) -> list[int]:
    """Deliver landed rows of one or more runs into the history.

    Per run only the delivery's newest landing counts, and it replaces the
    run's partition only when it is newer than the stored version; an older
    landing delivered late changes nothing.  Returns the runs written.
    """
    spark = landing_rows.sparkSession
    newest = landing_rows.groupBy("run_id").agg(F.max("landed_at").alias("landed_at")).cache()
    try:
        delivered = [r.run_id for r in newest.select("run_id").collect()]
        # Only the partitions of the delivered runs are read.
        stored = spark.read.parquet(history_path).filter(F.col("run_id").isin(delivered)).groupBy("run_id").agg(
            F.max("landed_at").alias("stored_at"))
        fresh = newest.join(stored, "run_id", "left").filter(
            F.col("stored_at").isNull() | (F.col("landed_at") > F.col("stored_at"))).drop("stored_at")
    except AnalysisException:
        fresh = newest
    keys = fresh.cache()
    written = [r[0] for r in keys.select("run_id").collect()]
    if not written:
        return []
    rows = landing_rows.join(bounded_broadcast(keys), ["run_id", "landed_at"], "left_semi")
    out = rows.select("run_id", "landed_at", "feed_id", "page", "pos", *silver_text_columns())
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_id").parquet(history_path)
    return written


def read_history(spark: SparkSession, history_path: str) -> DataFrame:
    stored = spark.read.parquet(history_path)
    return stored.select(F.col("run_id").cast("long").alias("run_id"), "feed_id", "page", "pos",
                         *[c for c, _ in SILVER_COLUMNS])


def snapshot_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivers every run's newest landings, then every older landing late,
    and returns the history, which the late deliveries must not change."""
    a = tables.load(spark, data_dir, "assignments")
    path = work_dir(spark, "history") + "/history"
    latest = R.latest_landings(a)
    newest_rows = a.join(bounded_broadcast(latest), ["run_id", "landed_at"], "left_semi")
    older_rows = a.join(bounded_broadcast(latest), ["run_id", "landed_at"], "left_anti")
    deliver(path, newest_rows)
    deliver(path, older_rows)
    return read_history(spark, path)


SNAPSHOT_HISTORY_SQL = """
WITH latest AS (SELECT run_id, max(landed_at) AS landed_at FROM assignments GROUP BY run_id)
SELECT a.run_id, feed_id, page, pos, NULLIF(CAST(licence_id AS VARCHAR), '') AS licenceId,
NULLIF(CAST(licence_number AS VARCHAR), '') AS licenceNumber, NULLIF(licensee, '') AS licensee, NULLIF(channel, '') AS channel,
regexp_replace(CAST(frequency AS VARCHAR), '\\.0$', '') AS frequency,
NULLIF(location, '') AS location, NULLIF(status, '') AS status, NULLIF(txrx, '') AS txrx,
CAST(suppressed AS VARCHAR) AS suppressed
FROM assignments a JOIN latest l ON a.run_id = l.run_id AND a.landed_at = l.landed_at"""


# ---------------------------------------------------------------- landing fetched runs beside earlier ones

EARLIER = "earlier"


def landed_records(pages: DataFrame) -> DataFrame:
    """Items of page replies with the columns of ``assignments`` but ``landed_at``.

    A value of another type than its column's is null.  ``extra`` holds all other
    fields of the item.
    """
    items = P.item_rows(P.parse_replies(pages))
    item = F.col("item")

    def typed(key: str, kind: str) -> Column:
        value = F.try_variant_get(item, f"$.{key}", "variant")
        return F.when(F.schema_of_variant(value) == kind.upper(), F.try_variant_get(value, "$", kind))
    rest = F.map_filter(F.from_json(F.to_json(item), "map<string,variant>"), lambda key, _: ~key.isin(*ITEM_JSON_KEYS))
    return items.select(
        P.integral_id(item).alias("licence_id"), "run_id", "feed_id", "page", F.col("pos").cast("int").alias("pos"),
        P.integral_id(item, "licenceNumber").alias("licence_number"), typed("licensee", "string").alias("licensee"),
        typed("channel", "string").alias("channel"), number(item, "$.frequency").alias("frequency"),
        *[typed(key, "string").alias(key) for key in ("location", "status", "txrx")], typed("suppressed", "boolean").alias("suppressed"),
        F.nullif(F.to_json(rest), F.lit("{}")).alias("extra"))


def extend_history(page_fetches: DataFrame, feeds: DataFrame, home: str, earlier: str) -> DataFrame:
    """Land the complete runs of the reply log that the history lacks, and return
    all rows added to it so far.

    The history begins with the table stored at ``earlier``, which stays where and
    as it is.  The new runs go to a folder of their own and join the history
    together, when the ledger names it.  (run, feed) pairs that miss pages are
    listed in ``left-out``.
    """
    spark, ledger = page_fetches.sparkSession, Ledger(page_fetches.sparkSession, home)
    if EARLIER not in ledger.folders():
        ledger.enter({EARLIER: earlier})
    flags, chosen, status = page_selection(page_fetches)
    flags.count()  # Fills the cache; steps that begin together would each parse the bodies.
    known = read_register_history(spark, home).select("run_id").distinct()
    new = kept(complete_runs(status, feeds).join(known, "run_id", "left_anti"))
    step = ledger.next_step()
    incomplete_pairs(status, flags).write.mode("overwrite").parquet(f"{home}/left-out/step-{step}")
    runs = [r.run_id for r in new.collect()]
    if runs:
        folder, landed_at = step_folder(home, step), F.lit(datetime.now(timezone.utc))
        pages = P.pick(page_fetches, chosen.join(F.broadcast(new), "run_id", "left_semi").select("fetch_id"))
        landed_records(pages).withColumn("landed_at", landed_at).write.mode("overwrite").parquet(folder)
        ledger.enter({run: folder for run in runs}, step)
    added = {folder for part, folder in ledger.folders().items() if part != EARLIER}
    return read_folders(spark, added, tables.ASSIGNMENTS_SCHEMA).drop("landed_at")


def read_register_history(spark: SparkSession, home: str) -> DataFrame:
    """Earlier and added runs as one table of landed records."""
    return read_folders(spark, Ledger(spark, home).folders().values(), tables.ASSIGNMENTS_SCHEMA)


def extend_register_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extends the stored records by the fetched runs, twice: the second time adds
    nothing."""
    replies, feeds = (tables.load(spark, data_dir, n) for n in ("page_fetches", "feeds"))
    home, earlier = work_dir(spark, "register-history"), tables.table_path(data_dir, "assignments")
    extend_history(replies, feeds, home, earlier)
    return extend_history(replies, feeds, home, earlier)


# ---------------------------------------------------------------- resuming a stopped refresh

MANIFEST_COLUMNS = ["run_id", "feed_id", "page", "fetch_id", "items"]


def land_with_checkpoint(page_fetches: DataFrame, out_dir: str, stop_after_data: bool = False) -> DataFrame:
    """Land complete (run, feed) pairs, skipping pages already landed.

    Progress lives in ``manifest/``, written per run after that run's bronze
    partition.  A run whose chosen replies differ from the manifest (new,
    changed, or half-written by a stopped attempt) has its bronze partition
    rewritten whole, then its manifest entries.  ``stop_after_data`` stops
    after the bronze write, as an interrupted job would.
    """
    spark = page_fetches.sparkSession
    flags, chosen, _ = page_selection(page_fetches)
    items = P.pick(flags, chosen.select("fetch_id")).select("run_id", "feed_id", "page", "fetch_id", F.col("n_items").alias("items"))
    wanted = items.cache()
    try:
        done = spark.read.parquet(f"{out_dir}/manifest").select(
            F.col("run_id").cast("long").alias("run_id"), "feed_id", "page", "fetch_id")
    except AnalysisException:
        done = None
    if done is None:
        todo_runs = wanted.select("run_id").distinct()
    else:
        new = wanted.select("run_id", "feed_id", "page", "fetch_id").join(
            done, ["run_id", "feed_id", "page", "fetch_id"], "left_anti").select("run_id")
        gone = done.join(wanted, ["run_id", "feed_id", "page", "fetch_id"], "left_anti").select("run_id")
        todo_runs = new.unionByName(gone).distinct()
    todo = todo_runs.cache()
    if todo.count() > 0:
        pages = P.pick(page_fetches, wanted.join(bounded_broadcast(todo), "run_id", "left_semi")
                       .select("fetch_id"))
        bronze_records(pages).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("run_id").parquet(f"{out_dir}/bronze")
        if stop_after_data:
            return wanted.filter(F.lit(False))
        wanted.join(bounded_broadcast(todo), "run_id", "left_semi").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{out_dir}/manifest")
    elif done is None:
        return wanted
    # Entries of a run that has no complete pair left stay on disk but don't count.
    return tables.read_back(wanted, f"{out_dir}/manifest").join(wanted, wanted.columns, "left_semi")


def refresh_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts a landing that stops after writing data, restarts it, then runs
    it once more; returns the manifest of landed pages."""
    pf = tables.load(spark, data_dir, "page_fetches")
    out = work_dir(spark, "resume")
    land_with_checkpoint(pf, out, stop_after_data=True)
    land_with_checkpoint(pf, out)
    return land_with_checkpoint(pf, out)


EXPORT_SILVER_CSV_SQL = "WITH " + PUBLISHED_RUNS_SQL + EXPORT_SILVER_CSV_SQL_TEMPLATE.replace("{records}", "lastrec")

LOAD_LICENCES_TABLE_SQL = EXPORT_SILVER_CSV_SQL

EXPORT_SILVER_JSON_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT licence_id, licensee, CAST(9 + coalesce(json_array_length(json_keys(extra)), 0) AS INTEGER) AS n_keys,
  coalesce(array_to_string(list_sort(json_keys(extra)), ','), '') AS extra_keys FROM lastrec"""

REFRESH_AFTER_STOP_SQL = "WITH " + PARSED_REPLIES_SQL + """
SELECT acc.run_id, acc.feed_id, acc.page, acc.fetch_id, CAST(json_array_length(rp.jb, '$.items') AS INTEGER) AS items
FROM acc JOIN plan USING (run_id, feed_id, page) JOIN pair USING (run_id, feed_id) JOIN rp ON rp.fetch_id = acc.fetch_id
WHERE pair.complete"""

# Reference SQL of the rows added to the history: items of the chosen replies of
# complete runs without landed rows.
EXTEND_REGISTER_HISTORY_SQL = "WITH " + PARSED_REPLIES_SQL + """,
cr AS (SELECT run_id FROM pair WHERE complete AND feed_id IN (SELECT feed_id FROM feeds) AND run_id NOT IN (SELECT run_id FROM assignments)
       GROUP BY run_id HAVING count(*) = (SELECT count(DISTINCT feed_id) FROM feeds)),
ch AS (SELECT acc.fetch_id FROM acc JOIN plan USING (run_id, feed_id, page) WHERE run_id IN (SELECT run_id FROM cr)),
it AS (SELECT run_id, feed_id, page, unnest(json_extract(jb, '$.items[*]')) AS i,
              CAST(generate_subscripts(json_extract(jb, '$.items[*]'), 1) - 1 AS INTEGER) AS pos
       FROM rp WHERE fetch_id IN (SELECT fetch_id FROM ch))
SELECT CASE WHEN json_type(i, '$.licenceID') IN ('UBIGINT', 'BIGINT') THEN CAST(i->'$.licenceID' AS BIGINT) END AS licence_id,
  run_id, feed_id, page, pos,
  CASE WHEN json_type(i, '$.licenceNumber') IN ('UBIGINT', 'BIGINT') THEN CAST(i->'$.licenceNumber' AS BIGINT) END AS licence_number,
  CASE WHEN json_type(i, '$.licensee') = 'VARCHAR' THEN i->>'$.licensee' END AS licensee,
  CASE WHEN json_type(i, '$.channel') = 'VARCHAR' THEN i->>'$.channel' END AS channel,
  CASE WHEN json_type(i, '$.frequency') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(i->'$.frequency' AS DOUBLE) END AS frequency,
  CASE WHEN json_type(i, '$.location') = 'VARCHAR' THEN i->>'$.location' END AS location,
  CASE WHEN json_type(i, '$.status') = 'VARCHAR' THEN i->>'$.status' END AS status,
  CASE WHEN json_type(i, '$.txrx') = 'VARCHAR' THEN i->>'$.txrx' END AS txrx,
  CASE WHEN json_type(i, '$.suppressed') = 'BOOLEAN' THEN CAST(i->'$.suppressed' AS BOOLEAN) END AS suppressed,
  len(list_filter(json_keys(i), lambda k: k NOT IN ('licenceID', 'licenceNumber', 'licensee', 'channel', 'frequency', 'location', 'status', 'txrx', 'suppressed'))) AS extra_keys
FROM it"""
