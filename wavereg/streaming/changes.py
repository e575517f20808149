"""What each new run added, removed or changed, kept up with the service hour by hour.

Refresh hours arrive as a stream.  Each hour's pages are requested once: the log of
replies knows which it has, and the stream's checkpoint which hours are done, so a
restart neither repeats nor skips an hour.  A run whose pages all arrived is
published: its licences are stored, compared with those of the published run before
it, and the differences written as one file.  A run that is published late also
renews the file of the run behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.refresh import complete_runs, page_selection
from ..sources import replies as P
from ..sources.ledger import Ledger, read_folders, step_folder
from ..sources.reply_log import ReplyLog, Service
from .jobs import _run_to_end, releasing

# The item fields that tell whether a licence changed.
COMPARED_FIELDS = ["licenceNumber", "licensee", "channel", "frequency", "location", "status", "txrx", "suppressed"]

LICENCE_SCHEMA = "licence_id long, fields array<string>, run_id long"
CHANGE_SCHEMA = "run_id long, licence_id long, prev_run_id long, change string"


def comparable(value: Column) -> Column:
    """A JSON value as text that is equal for equal values: 5 and 5.0 are, 5 and
    "5" are not.  JSON's null is null, like a missing field."""
    kind = F.schema_of_variant(value)
    mark = F.when(kind == "STRING", "text ").when(kind == "BOOLEAN", "flag ") \
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), "json ").otherwise("number ")
    return F.when(kind != "VOID", F.concat(mark, P.value_text(value)))


def served_licences(pages: DataFrame) -> DataFrame:
    """The licences of page replies, each once per run with its compared fields.  Of
    repeated ones the smallest feed, page and position counts."""
    items = P.item_rows(P.parse_replies(pages))
    fields = [F.try_variant_get("item", f"$.{name}", "variant") for name in COMPARED_FIELDS]
    rows = items.select("run_id", "feed_id", "page", "pos", P.integral_id(F.col("item")).alias("licence_id"),
                        F.transform(F.array(*fields), comparable).alias("fields"))
    first = rows.filter("licence_id is not null").groupBy("run_id", "licence_id") \
        .agg(F.min(F.struct("feed_id", "page", "pos", "fields")).alias("first"))
    return first.select("licence_id", "first.fields", "run_id")


def run_changes(licences: DataFrame, run: int, before: int | None) -> DataFrame:
    """How the licences of one run differ from those of the run before; no rows if
    there is none."""
    old = licences.filter(F.col("run_id") == F.lit(before)).select("licence_id", F.col("fields").alias("old"))
    new = licences.filter((F.col("run_id") == run) & F.lit(before is not None)).select("licence_id", F.col("fields").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    return new.join(old, "licence_id", "full_outer").select(
        F.lit(run).cast("long").alias("run_id"), "licence_id", F.lit(before).cast("long").alias("prev_run_id"),
        change.alias("change")).filter("change is not null")


def runs_to_compare(hours: list[tuple], published: set[int], new: set[int]) -> list[tuple]:
    """(run, published run before it) for the new runs and those right behind them.
    ``hours`` holds (scheduled_at, run_id)."""
    order = [run for _, run in sorted(hours) if run in published]
    return [(run, before) for before, run in zip([None, *order], order) if run in new or before in new]


def register_changes_stream(hours: DataFrame, service: Service, feeds: DataFrame, home: str) -> DataFrame:
    """Fetch every refresh hour of the stream ``hours`` (with the columns of
    ``fetch_runs``) and return the changes of all published runs."""
    spark = hours.sparkSession
    licences = f"{home}/licences"

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("scheduled_at", "run_id").write.mode("overwrite").parquet(f"{home}/hours/batch={batch_id}")
        known = spark.read.schema("scheduled_at timestamp, run_id long, batch long").parquet(f"{home}/hours").collect()
        runs = [r.run_id for r in known if r.batch == batch_id]
        if not runs:
            return
        log = ReplyLog(spark, f"{home}/replies")
        log.fetch(service, feeds, runs)
        replies = log.replies().filter(F.col("run_id").isin(runs))
        _, chosen, status = page_selection(replies)
        new = {r.run_id for r in complete_runs(status, feeds).collect()}
        # A run is fetched once, so a repeated batch writes the same licences.
        served_licences(P.pick(replies, chosen).filter(F.col("run_id").isin(list(new)))).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(licences)
        stored = spark.read.schema(LICENCE_SCHEMA).parquet(licences)
        ledger, folders = Ledger(spark, f"{home}/changes"), {}
        published = new | {int(run) for run in ledger.folders()}
        for run, before in runs_to_compare([(r.scheduled_at, r.run_id) for r in known], published, new):
            folders[run] = f"{step_folder(ledger.home, batch_id)}/run-{run}"
            run_changes(stored, run, before).repartition(1).write.mode("overwrite").parquet(folders[run])
        ledger.enter(folders, batch_id)

    _run_to_end(hours.writeStream.foreachBatch(releasing(refresh)), f"{home}/checkpoint")
    return published_changes(spark, home)


def published_changes(spark: SparkSession, home: str) -> DataFrame:
    """The changes of all published runs, from their files."""
    return read_folders(spark, Ledger(spark, f"{home}/changes").folders().values(), CHANGE_SCHEMA)
