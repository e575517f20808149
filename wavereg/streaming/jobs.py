"""Structured Streaming versions of the refresh: replies and landings arrive
as files, and the outputs are maintained batch by batch.

Every query has a checkpoint location, so a restart resumes after the last
committed micro-batch and no input row is counted twice.  State is kept in
tables written by ``foreachBatch`` whose writes are keyed by the batch id or
overwrite whole partitions, so replaying a batch writes the same files.
Results never depend on arrival order: each output is a function of all
rows seen, not of their sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions.text import silver_text_columns
from ..operators import records as R
from ..operators.fetches import PARSED_REPLIES_SQL
from ..operators.holders import ASSIGNMENTS_BY_HOLDER_SQL, PUBLISHED_RUNS_SQL
from ..plans.refresh import LAND_RUN_PAGES_KEYS_SQL
from ..plans import exports as E
from ..plans.history import silver_json
from ..plans.publishing import publish, published_outputs
from ..plans.refresh import bronze_records, export_runs, page_selection
from ..session import bounded_broadcast, released_key_tables, work_dir
from ..sources import replies as P
from ..sources import tables
from ..sources.ledger import Ledger, counting_rows, read_folders, step_folder


def table_stream(spark: SparkSession, source: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream of one stored table (a folder or a glob of Parquet files)."""
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def single_file_source(data_dir: str, name: str) -> str:
    """Glob naming a table stored as one Parquet file (a stream source needs
    a folder or a pattern)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def _run_to_end(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def releasing(batch_fn):
    """Wrap a ``foreachBatch`` function so the small key tables a batch
    caches are released when the batch ends."""
    def run(batch: DataFrame, batch_id: int) -> None:
        with released_key_tables():
            batch_fn(batch, batch_id)
    return run


def add_counts(counts: DataFrame, batch_id: int, path: str) -> None:
    """Store what a batch counted, in folders by run and batch.

    The sums over all batches are the counts so far.  A batch costs what it holds,
    however many runs came before, and a repeated one writes the same files.
    """
    counts.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_id", "batch").parquet(path)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


# ---------------------------------------------------------------- fetch progress monitor

def fetch_monitor(spark: SparkSession, replies: DataFrame, fetch_runs: DataFrame, out_dir: str) -> DataFrame:
    """Per-run fetch progress from a stream of replies.

    Each batch adds what its replies count for each page; pages are rolled up per
    run when read.
    """
    runs = fetch_runs.select("run_id", "completed_at")

    def count(batch: DataFrame, batch_id: int) -> None:
        late = F.coalesce(F.col("requested_at") > F.col("completed_at"), F.lit(False))
        counts = P.parse_replies(batch).join(bounded_broadcast(runs), "run_id", "left").groupBy(*P.PAGE_KEY).agg(
            F.count(F.lit(1)).alias("attempts"), F.count_if("has_items").alias("accepted"), F.count_if(late).alias("late"))
        add_counts(counts, batch_id, f"{out_dir}/pages")

    _run_to_end(replies.writeStream.foreachBatch(releasing(count)), f"{out_dir}/checkpoint")
    columns = "feed_id long, page int, attempts long, accepted long, late long, run_id long"
    pages = _read_or_empty(spark, f"{out_dir}/pages", columns).groupBy(*P.PAGE_KEY).agg(
        *[F.sum(c).alias(c) for c in ("attempts", "accepted", "late")])
    return pages.groupBy("run_id").agg(
        F.sum("attempts").alias("attempts"), F.sum("accepted").alias("accepted"),
        (F.sum("attempts") - F.sum("accepted")).alias("failed"),
        F.count_if(F.col("accepted") > 0).alias("pages_accepted"), F.sum("late").alias("late"))


def stream_fetch_monitor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = table_stream(spark, single_file_source(data_dir, "page_fetches"), "page_fetches")
    return fetch_monitor(spark, stream, tables.fetch_runs(spark, data_dir), work_dir(spark, "fetch-monitor"))


# ---------------------------------------------------------------- holder counts from landings

def holder_counts(spark: SparkSession, landings: DataFrame, out_dir: str) -> DataFrame:
    """Holder counts per run from a stream of landed rows; for each run only
    its landing with the largest ``landed_at`` counts, however late it came.

    Each batch adds its counts per (run, landing, holder); the newest landing
    per run is chosen when they are read.
    """
    def count(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("run_id", "landed_at", "licensee").agg(F.count(F.lit(1)).alias("assignment_count"))
        add_counts(counts, batch_id, f"{out_dir}/counts")

    _run_to_end(landings.writeStream.foreachBatch(count), f"{out_dir}/checkpoint")
    counts = _read_or_empty(spark, f"{out_dir}/counts", "landed_at timestamp, licensee string, assignment_count long, run_id long")
    newest = counts.groupBy("run_id").agg(F.max("landed_at").alias("landed_at"))
    return counts.join(bounded_broadcast(newest), ["run_id", "landed_at"], "left_semi") \
        .groupBy("run_id", "licensee").agg(F.sum("assignment_count").alias("assignment_count"))


def stream_holder_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = table_stream(spark, single_file_source(data_dir, "assignments"), "assignments")
    return holder_counts(spark, stream, work_dir(spark, "holder-counts"))


# ---------------------------------------------------------------- continuous landing

def replies_of_touched_runs(batch: DataFrame, batch_id: int, home: str) -> DataFrame:
    """Store the accepted replies of a batch, and return those of all batches so
    far for the runs that the batch has any for.

    They lie in folders by run and batch: a repeated batch writes the same files,
    and a batch reads the replies of its own runs only.
    """
    spark, path, columns = batch.sparkSession, f"{home}/accepted", tables.PAGE_FETCHES_SCHEMA.fieldNames()
    P.parse_replies(batch).filter("has_items").select(*columns, F.lit(batch_id).alias("batch")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_id", "batch").parquet(path)
    accepted = spark.read.schema(batch.select(*columns, F.lit(batch_id).alias("batch")).schema).parquet(path)
    runs = [r.run_id for r in accepted.filter(F.col("batch") == batch_id).select("run_id").distinct().collect()]
    return accepted.filter(F.col("run_id").isin(runs)).select(*columns)


def land_pages_stream(spark: SparkSession, replies: DataFrame, out_dir: str) -> DataFrame:
    """Land pages as replies stream in; a (run, feed) is published once page
    1's count is known and every planned page has an accepted reply.

    Each batch plans the runs it touches anew from all their replies and writes
    their ready pairs to its own folder, which the ledger then names for these
    runs: a later accepted reply replaces its page, and a pair that turns out to
    miss pages is no longer there.
    """
    bronze_dir = f"{out_dir}/bronze"

    def publish(batch: DataFrame, batch_id: int) -> None:
        own = replies_of_touched_runs(batch, batch_id, out_dir)
        folder, ledger = step_folder(bronze_dir, batch_id), Ledger(spark, bronze_dir)
        _, chosen, status = page_selection(own)
        bronze_records(P.pick(own, chosen.select("fetch_id"))).write.mode("overwrite").parquet(folder)
        ready = {str(r.run_id) for r in status.filter("complete").select("run_id").distinct().collect()}
        runs = {str(r.run_id) for r in own.select("run_id").distinct().collect()}
        ledger.enter({run: folder if run in ready else None for run in runs}, batch_id)

    _run_to_end(replies.writeStream.foreachBatch(releasing(publish)), f"{out_dir}/checkpoint")
    folders = Ledger(spark, bronze_dir).folders()
    columns = "run_id long, feed_id long, page int, pos int, licence_id long"
    landed = read_folders(spark, folders.values(), columns)
    return counting_rows(landed, folders) if folders else landed


def stream_land_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = table_stream(spark, single_file_source(data_dir, "page_fetches"), "page_fetches")
    return land_pages_stream(spark, stream, work_dir(spark, "land-stream"))


# ---------------------------------------------------------------- publishing runs from replies

def publish_runs_stream(replies: DataFrame, fetch_runs: DataFrame, feeds: DataFrame, out_dir: str,
                        table_name: str = "licences") -> DataFrame:
    """Keep the published files of all runs current while replies stream in, and
    return what they hold.

    A run appears once its last page has arrived.  A later accepted reply renews
    its files, and one that announces further pages withdraws them until these
    have arrived.  The result depends on the replies, not on their order.
    """
    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        own = replies_of_touched_runs(batch, batch_id, out_dir)
        publish(own, fetch_runs, feeds, f"{out_dir}/published", batch_id, table_name)

    _run_to_end(replies.writeStream.foreachBatch(releasing(publish_batch)), f"{out_dir}/checkpoint")
    return published_outputs(replies.sparkSession, f"{out_dir}/published", table_name)


def stream_publish_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = table_stream(spark, single_file_source(data_dir, "page_fetches"), "page_fetches")
    return publish_runs_stream(stream, tables.fetch_runs(spark, data_dir), tables.feeds(spark, data_dir), work_dir(spark, "publish-stream"))


# ---------------------------------------------------------------- snapshot refresh on completed runs

def snapshot_refresh_stream(spark: SparkSession, manifests: DataFrame, assignments: DataFrame,
                            out_dir: str, table_name: str = "licences") -> DataFrame:
    """Refresh all outputs as completed run manifests arrive.

    Each batch's completed runs are counted from their latest landing, and
    their counts, silver exports, summary and leaderboard are written to their
    own partitions.  The current run is then recomputed as the largest
    ``scheduled_at`` over everything written, so an older run arriving late
    never becomes current; the licences table is replaced when the current run
    is in the batch.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        done = batch.filter(F.col("completed_at").isNotNull()).select("run_id", "scheduled_at", "completed_at").cache()
        if done.isEmpty():
            done.unpersist()
            return
        rows = assignments.join(bounded_broadcast(done.select("run_id")), "run_id", "left_semi")
        recs = R.run_records(rows).cache()
        per = recs.groupBy("run_id", "licensee").agg(F.count(F.lit(1)).alias("n")).groupBy("run_id").agg(
            F.sum("n").cast("long").alias("records"), F.count(F.lit(1)).alias("holders"))
        out = per.join(bounded_broadcast(done.drop("completed_at")), "run_id")
        out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("run_id").parquet(f"{out_dir}/runs")
        stored = spark.read.parquet(f"{out_dir}/runs")
        stored.agg(F.max_by("run_id", "scheduled_at").alias("current_run")).write.mode("overwrite") \
            .parquet(f"{out_dir}/current")
        silver = recs.select("run_id", "feed_id", "page", "pos", *silver_text_columns())
        # Texts are made after sorting, which reads its input twice.
        ordered = recs.orderBy("run_id", "feed_id", "page", "pos").select("run_id", *silver_text_columns())
        export_runs(silver_json(recs, "run_id"), silver, recs.select("run_id", "licensee"),
                    recs.select("run_id").distinct(), done, out_dir, ordered=ordered)
        current = spark.read.parquet(f"{out_dir}/current").first()[0]
        newest = silver.filter(F.col("run_id") == current).select(*E.SILVER_NAMES)
        if not newest.isEmpty():
            E.replace_table(newest, table_name, f"{out_dir}/tables/{table_name}")
        recs.unpersist()
        done.unpersist()

    _run_to_end(manifests.writeStream.foreachBatch(releasing(publish)), f"{out_dir}/checkpoint")
    runs = _read_or_empty(spark, f"{out_dir}/runs", "records long, holders long, scheduled_at timestamp, run_id long")
    current = _read_or_empty(spark, f"{out_dir}/current", "current_run long")
    cur = current.first()
    cur_id = cur[0] if cur else None
    return runs.select(F.col("run_id").cast("long").alias("run_id"), "records", "holders",
                       F.coalesce(F.col("run_id") == F.lit(cur_id), F.lit(False)).alias("is_current"))


def stream_snapshot_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stream = table_stream(spark, single_file_source(data_dir, "fetch_runs"), "fetch_runs")
    return snapshot_refresh_stream(spark, stream, tables.assignments(spark, data_dir),
                                   work_dir(spark, "snapshot-stream"))


# ---------------------------------------------------------------- reference SQL of the final results

STREAM_FETCH_MONITOR_SQL = "WITH " + PARSED_REPLIES_SQL + """
SELECT rp.run_id, count(*) AS attempts, count(*) FILTER (WHERE has_items) AS accepted,
  count(*) FILTER (WHERE NOT has_items) AS failed,
  count(DISTINCT CASE WHEN has_items THEN (feed_id, page) END) AS pages_accepted,
  count(*) FILTER (WHERE requested_at > r.completed_at) AS late
FROM rp LEFT JOIN fetch_runs r ON rp.run_id = r.run_id GROUP BY rp.run_id"""

STREAM_HOLDER_COUNTS_SQL = ASSIGNMENTS_BY_HOLDER_SQL

STREAM_LAND_PAGES_SQL = "SELECT run_id, feed_id, page, pos, licence_id FROM (" + LAND_RUN_PAGES_KEYS_SQL + ")"

STREAM_SNAPSHOT_REFRESH_SQL = "WITH " + PUBLISHED_RUNS_SQL + """
SELECT p.run_id, count(*) AS records,
  count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS holders,
  p.run_id = (SELECT run_id FROM lastrun) AS is_current
FROM pubrec p GROUP BY p.run_id"""
