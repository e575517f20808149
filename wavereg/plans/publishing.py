"""Publishing runs as their replies arrive, from the service or a stream.

A run is published once every page of every feed has an accepted reply.  Its
exports, summary and leaderboard go to a new folder and appear together when the
folder is entered in the ledger.  Later replies publish the run anew, or withdraw it
if they announce pages that are missing.  The licences table shows the newest
published run, whatever order runs are published in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import replies as P
from ..sources.ledger import Ledger, counting_rows, step_folder
from ..sources.reply_log import ReplyLog, Service
from . import exports as E
from .refresh import SUMMARY_SCHEMA, refresh


def publish(replies: DataFrame, fetch_runs: DataFrame, feeds: DataFrame, home: str, step: int | None = None,
            table_name: str = "licences") -> None:
    """Publish every complete run of ``replies``, which holds all replies of its
    runs, and withdraw its other runs.  A step that is repeated after a stop gives
    the same files."""
    spark = replies.sparkSession
    ledger = Ledger(spark, home)
    step = ledger.next_step() if step is None else step
    folder = step_folder(home, step)
    done = [str(r.runId) for r in refresh(replies, fetch_runs, feeds, folder, table_name=None).select("runId").collect()]
    before = ledger.folders()
    gone = [str(r.run_id) for r in replies.select("run_id").distinct().collect() if str(r.run_id) not in done]
    ledger.enter({run: folder for run in done} | {run: None for run in gone if run in before}, step)
    show_newest_run(spark, fetch_runs, home, table_name)


def show_newest_run(spark: SparkSession, fetch_runs: DataFrame, home: str, table_name: str) -> None:
    """Replace the licences table if it doesn't show the newest published run."""
    published, shown = Ledger(spark, home).folders(), Ledger(spark, f"{home.rstrip('/')}/table")
    newest = fetch_runs.filter(F.col("run_id").isin([int(run) for run in published])) \
        .orderBy(F.desc("scheduled_at"), F.desc("run_id")).select("run_id").first()
    folder = newest and f"{published[str(newest.run_id)]}/bronze/run_id={newest.run_id}"
    if folder == shown.folders().get(table_name):
        return
    schema = E.SILVER_TEXT_SCHEMA
    has_rows = folder and newest.run_id in {r.runId for r in _summaries(spark, published).filter("totalLicenses > 0").collect()}
    rows = spark.read.schema(schema).parquet(folder) if has_rows else spark.createDataFrame([], schema)
    E.replace_table(rows, table_name, f"{home.rstrip('/')}/table/{table_name}")
    shown.enter({table_name: folder})


def _outputs(spark: SparkSession, published: dict[str, str], name: str, read) -> DataFrame:
    """One kind of output of all published runs with its ``run_id``; ``read``
    gets a reader and the folders.  Files that a later step replaced are left out."""
    reader = spark.read.option("recursiveFileLookup", "true")
    return counting_rows(read(reader, [f"{folder}/{name}" for folder in sorted(set(published.values()))]), published)


def _summaries(spark: SparkSession, published: dict[str, str]) -> DataFrame:
    return _outputs(spark, published, "summary", lambda reader, paths: reader.schema(SUMMARY_SCHEMA).json(paths))


def published_outputs(spark: SparkSession, home: str, table_name: str = "licences") -> DataFrame:
    """For every published run, what its files hold, read back from them."""
    published = Ledger(spark, home).folders()
    if not published:
        return spark.createDataFrame([], "run_id long, csv_rows long, json_rows long, unique_holders long, leaders long, "
                                         "top_count long, table_rows long")
    shown = Ledger(spark, f"{home.rstrip('/')}/table").folders().get(table_name)
    current = int(shown.rsplit("=", 1)[1])
    spark.catalog.refreshTable(table_name)  # a stream replaces it in a session of its own
    csv = _outputs(spark, published, "silver_csv", lambda reader, paths: reader.schema(E.SILVER_TEXT_SCHEMA).options(**E.CSV_READ).csv(paths))
    lines = _outputs(spark, published, "silver_json", lambda reader, paths: reader.text(paths))
    board = _outputs(spark, published, "leaderboard", lambda reader, paths: reader.schema(
        "licensee string, assignment_count long").options(**E.CSV_READ).csv(paths))
    out = _summaries(spark, published).select("run_id", F.col("uniqueHolders").alias("unique_holders")) \
        .join(csv.groupBy("run_id").agg(F.count(F.lit(1)).alias("csv_rows")), "run_id", "left") \
        .join(lines.groupBy("run_id").agg(F.count(F.lit(1)).alias("json_rows")), "run_id", "left") \
        .join(board.groupBy("run_id").agg(F.count(F.lit(1)).alias("leaders"), F.max("assignment_count").alias("top_count")), "run_id", "left")
    rows = {c: F.coalesce(c, F.lit(0).cast("long")) for c in ("csv_rows", "json_rows", "leaders")}
    return out.withColumns(rows).withColumn("table_rows", F.when(F.col("run_id") == current, F.lit(spark.table(table_name).count()))) \
        .select("run_id", "csv_rows", "json_rows", "unique_holders", "leaders", "top_count", "table_rows")


def refresh_from_service(service: Service, feeds: DataFrame, fetch_runs: DataFrame, runs: list[int], home: str,
                         table_name: str = "licences") -> DataFrame:
    """Fetch the runs from the service and publish those whose pages all arrived.

    Returns, per run, the requests sent, the 429 replies, the pages that failed,
    whether the run is published and its records.
    """
    spark = feeds.sparkSession
    log = ReplyLog(spark, f"{home.rstrip('/')}/replies")
    log.fetch(service, feeds, runs)
    replies = log.replies().filter(F.col("run_id").isin(runs))
    publish(replies, fetch_runs, feeds, f"{home.rstrip('/')}/published", table_name=table_name)
    published = published_outputs(spark, f"{home.rstrip('/')}/published", table_name)
    pages = P.reply_flags(replies).groupBy(*P.PAGE_KEY).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("http_status") == 429).alias("rate_limited"), F.max("is_valid").alias("accepted"))
    per_run = pages.groupBy("run_id").agg(F.sum("requests").alias("requests"), F.sum("rate_limited").alias("rate_limited"),
                                          F.count_if(~F.col("accepted")).alias("failed_pages"))
    return per_run.join(published.select("run_id", "json_rows"), "run_id", "left").select(
        "run_id", "requests", "rate_limited", "failed_pages", F.col("json_rows").isNotNull().alias("published"),
        F.coalesce("json_rows", F.lit(0).cast("long")).alias("records"))
