"""The hourly refresh: from raw page replies to every published output.

Steps, all as DataFrame jobs over the reply log:

1. Parse replies once; pick the latest accepted reply of each page.
2. Plan each (run, feed) from page 1's ``totalPages``; a pair is complete
   when every planned page has an accepted reply, and a run is complete when
   every known feed is.  Incomplete runs publish nothing.
3. Land the chosen page replies, partitioned by run (``pages/``).
4. Explode items into bronze records with every field (``bronze/``).
5. Export silver JSON (every field) and silver CSV (nine text columns).
6. Write the per-run summary JSON and the top-25 leaderboard CSV.
7. Replace the queryable ``licences`` table if one of the runs is the newest
   ever published here; an older run that is published late leaves it alone.

Every write overwrites only the partitions of the runs it publishes, so a
re-run, or a run delivered again, leaves the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import empty_to_null, is_fixed_site
from ..functions.time import iso_utc
from ..operators.fetches import PARSED_REPLIES_SQL
from ..session import BROADCAST_ROW_LIMIT, bounded_broadcast, kept, work_dir
from ..sources import replies as P
from ..sources import tables
from . import exports as E

# Item key read for each published column, in export order.
ITEM_FIELDS = [("licenceId", "licenceID"), ("licenceNumber", "licenceNumber"), ("licensee", "licensee"),
               ("channel", "channel"), ("frequency", "frequency"), ("location", "location"),
               ("status", "status"), ("txrx", "txrx"), ("suppressed", "suppressed")]


SUMMARY_SCHEMA = ("runId long, totalLicenses long, activeAssignments long, uniqueHolders long, "
                  "lastUpdateUTC string")


class IncompleteRunError(RuntimeError):
    """A run was asked to publish although some planned page never arrived."""


def page_selection(page_fetches: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(flags of all replies, chosen page replies, per-pair status).

    Chosen pages are the latest accepted reply of every planned page of a
    complete (run, feed) pair.
    """
    parsed = P.reply_flags(page_fetches)
    selection = P.accepted_selection(parsed)
    status = kept(P.pair_status(parsed, selection))
    planned = P.planned_pages(status.filter("complete"))
    chosen = selection.join(planned, P.PAGE_KEY, "inner")
    return parsed, chosen, status


def complete_runs(status: DataFrame, feeds: DataFrame) -> DataFrame:
    """Runs whose every known feed is a complete pair."""
    known = feeds.select("feed_id").distinct()
    n_feeds = known.count()
    done = status.filter("complete").join(bounded_broadcast(known), "feed_id", "left_semi")
    return done.groupBy("run_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") == n_feeds) \
        .select("run_id")


def incomplete_pairs(status: DataFrame, parsed: DataFrame) -> DataFrame:
    """(run, feed) pairs seen in the replies that are not complete."""
    pairs = parsed.select(*P.PAIR_KEY).distinct()
    return pairs.join(status.filter("complete").select(*P.PAIR_KEY), P.PAIR_KEY, "left_anti")


def bronze_records(pages: DataFrame) -> DataFrame:
    """Items of landed page replies: (run_id, feed_id, page, pos, licence_id,
    item) with the item as compact JSON text carrying all its keys, plus
    ``holder`` (the licensee exactly as served) and the nine published text
    columns, all read in the same pass that explodes the items."""
    items = P.item_rows(P.parse_replies(pages))
    it = F.col("item")
    text = [F.nullif(F.col("texts")[i], F.lit("")).alias(out) for i, (out, _) in enumerate(ITEM_FIELDS)]
    holder = [key for _, key in ITEM_FIELDS].index("licensee")
    return items.withColumn("texts", P.item_texts(it, [key for _, key in ITEM_FIELDS])).select(
        "run_id", "feed_id", "page", F.col("pos").cast("int").alias("pos"), P.integral_id(it).alias("licence_id"),
        F.to_json(it).alias("item"), F.col("texts")[holder].alias("holder"), *text)


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """The nine published text columns of bronze records."""
    return bronze.select("run_id", "feed_id", "page", "pos", *[out for out, _ in ITEM_FIELDS])


def summary_of(bronze_like: DataFrame, published: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Per published run: item totals, distinct holders (null one value apart
    from '') and the run's completion time as ISO text.  A run without items
    has totals of 0."""
    per = bronze_like.groupBy("run_id", "licensee").agg(F.count(F.lit(1)).alias("n"))
    sums = per.groupBy("run_id").agg(F.sum("n").cast("long").alias("total"),
                                     F.count(F.lit(1)).alias("uniqueHolders"))
    runs = bounded_broadcast(fetch_runs.select("run_id", "completed_at"))
    out = published.join(sums, "run_id", "left").join(runs, "run_id", "left")
    total, unique = (F.coalesce(c, F.lit(0).cast("long")) for c in ("total", "uniqueHolders"))
    return out.select(F.col("run_id").alias("runId"), total.alias("totalLicenses"),
                      total.alias("activeAssignments"), unique.alias("uniqueHolders"),
                      F.when(F.col("completed_at").isNotNull(), iso_utc("completed_at")).alias("lastUpdateUTC"))


def leaderboard_of(silver: DataFrame, k: int = 25) -> DataFrame:
    """Top-``k`` non-mobile holders per run from silver text columns."""
    fixed = silver.filter(is_fixed_site("location")).select("run_id", empty_to_null("licensee").alias("licensee"))
    counted = fixed.groupBy("run_id", "licensee").agg(F.count(F.lit(1)).alias("assignment_count"))
    order = Window.partitionBy("run_id").orderBy(F.col("assignment_count").desc(),
                                                 F.col("licensee").asc_nulls_last())
    return counted.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def export_runs(items: DataFrame, silver: DataFrame, holders: DataFrame, runs: DataFrame, fetch_runs: DataFrame,
                out_dir: str, k: int = 25, ordered: DataFrame | None = None) -> None:
    """Write the silver exports, the summary and the leaderboard of ``runs``.

    ``items`` has run_id and each record's JSON text as ``value``, ``silver`` the
    published text columns, ``holders`` run_id and the licensee as served.
    ``ordered`` has run_id and the text columns by run, feed, page and position;
    without it ``silver`` is sorted, which computes its columns twice.
    """
    if ordered is None:
        ordered = silver.orderBy("run_id", "feed_id", "page", "pos").select("run_id", *E.SILVER_NAMES)
    E.export_json_lines(items, f"{out_dir}/silver_json", ["run_id"])
    E.export_csv(ordered, f"{out_dir}/silver_csv", ["run_id"])
    E.export_summary(summary_of(holders, runs, fetch_runs).withColumn("run_id", F.col("runId")),
                     f"{out_dir}/summary", ["run_id"])
    E.export_leaderboard(leaderboard_of(silver, k), f"{out_dir}/leaderboard", ["run_id"])


def refresh(page_fetches: DataFrame, fetch_runs: DataFrame, feeds: DataFrame, out_dir: str,
            k: int = 25, table_name: str | None = "licences", run_id: int | None = None) -> DataFrame:
    """Run the refresh over the reply log and return the published summaries.
    Without ``table_name`` no table is replaced.

    With ``run_id`` only that run is published and an incomplete run raises
    ``IncompleteRunError`` before anything is written.
    """
    spark = page_fetches.sparkSession
    parsed, chosen, status = page_selection(page_fetches)
    runs = kept(complete_runs(status, feeds))
    if run_id is not None:
        if runs.filter(F.col("run_id") == run_id).count() == 0:
            missing = incomplete_pairs(status, parsed).filter(F.col("run_id") == run_id).collect()
            raise IncompleteRunError(f"run {run_id} is incomplete: {[tuple(r) for r in missing]}")
        runs = runs.filter(F.col("run_id") == run_id)
    n_runs = runs.count()
    if n_runs == 0:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    # One row per complete run, counted above, so it is broadcast whole.
    runs_b = F.broadcast(runs) if n_runs <= BROADCAST_ROW_LIMIT else runs
    chosen = chosen.join(runs_b, "run_id", "left_semi")

    # 3. land the chosen replies
    pages = P.pick(page_fetches, chosen.select("fetch_id")).select(
        "run_id", "feed_id", "page", "fetch_id", "requested_at", "http_status", "body")
    pages.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_id").parquet(f"{out_dir}/pages")
    landed = spark.read.parquet(f"{out_dir}/pages").join(runs_b, "run_id", "left_semi")

    # 4. bronze
    records = bronze_records(landed)
    records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_id").parquet(f"{out_dir}/bronze")
    bronze = tables.read_back(records, f"{out_dir}/bronze").join(runs_b, "run_id", "left_semi")

    # 5. and 6. silver exports, summary and leaderboard
    silver = silver_from_bronze(bronze)
    export_runs(bronze.select("run_id", F.col("item").alias("value")), silver,
                bronze.select("run_id", F.col("holder").alias("licensee")), runs, fetch_runs, out_dir, k)

    written = spark.read.schema(SUMMARY_SCHEMA + ", run_id long").json(f"{out_dir}/summary")

    # 7. licences table: the newest run published so far
    newest = table_name and fetch_runs.join(written.select("run_id"), "run_id", "left_semi").orderBy(
        F.col("scheduled_at").desc(), F.col("run_id").desc()).select("run_id").first()
    if newest and not runs.filter(F.col("run_id") == newest[0]).isEmpty():
        current = silver.filter(F.col("run_id") == newest[0]).select(*E.SILVER_NAMES)
        E.replace_table(current, table_name, f"{out_dir}/tables/{table_name}")
    return written.join(runs_b, "run_id", "left_semi").drop("run_id")


def refresh_run_outputs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every complete run of the reply log into a new output folder."""
    pf, runs, feeds = (tables.load(spark, data_dir, n) for n in ("page_fetches", "fetch_runs", "feeds"))
    return refresh(pf, runs, feeds, work_dir(spark, "refresh"))


def land_run_pages(page_fetches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(bronze records of every complete (run, feed) pair, incomplete pairs)."""
    parsed, chosen, status = page_selection(page_fetches)
    pages = P.pick(page_fetches, chosen.select("fetch_id"))
    return bronze_records(pages), incomplete_pairs(status, parsed)


def land_run_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes bronze partitioned by run and the incomplete pairs, and returns
    bronze read back."""
    pf = tables.load(spark, data_dir, "page_fetches")
    out = work_dir(spark, "land")
    bronze, missing = land_run_pages(pf)
    bronze.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("run_id").parquet(f"{out}/bronze")
    missing.write.mode("overwrite").parquet(f"{out}/incomplete_pairs")
    return tables.read_back(bronze, f"{out}/bronze").select("run_id", "feed_id", "page", "pos", "licence_id", "item")


# Reference SQL of the refresh summary: complete runs of the reply log with
# their item totals, distinct holders and completion time.
REFRESH_RUN_OUTPUTS_SQL = "WITH " + PARSED_REPLIES_SQL + """,
cr AS (SELECT run_id FROM pair WHERE complete AND feed_id IN (SELECT feed_id FROM feeds)
       GROUP BY run_id HAVING count(*) = (SELECT count(DISTINCT feed_id) FROM feeds)),
ch AS (SELECT acc.* FROM acc JOIN plan USING (run_id, feed_id, page) JOIN pair USING (run_id, feed_id)
       WHERE pair.complete AND run_id IN (SELECT run_id FROM cr)),
it AS (SELECT rp.run_id, unnest(json_extract(rp.jb, '$.items[*]')) AS item FROM rp JOIN ch ON rp.fetch_id = ch.fetch_id),
h AS (SELECT run_id, json_extract_string(item, '$.licensee') AS licensee FROM it)
SELECT h.run_id AS runId, count(*) AS totalLicenses, count(*) AS activeAssignments,
  count(DISTINCT licensee) + max(CASE WHEN licensee IS NULL THEN 1 ELSE 0 END) AS uniqueHolders,
  strftime(any_value(r.completed_at), '%Y-%m-%dT%H:%M:%S+00:00') AS lastUpdateUTC
FROM h LEFT JOIN fetch_runs r ON h.run_id = r.run_id GROUP BY h.run_id"""

# Reference SQL of landed bronze rows without the item text: every item of
# the chosen page replies of complete (run, feed) pairs.
LAND_RUN_PAGES_KEYS_SQL = "WITH " + PARSED_REPLIES_SQL + """,
ch AS (SELECT acc.* FROM acc JOIN plan USING (run_id, feed_id, page) JOIN pair USING (run_id, feed_id) WHERE pair.complete),
it AS (SELECT rp.run_id, rp.feed_id, rp.page, unnest(json_extract(rp.jb, '$.items[*]')) AS item,
              CAST(generate_subscripts(json_extract(rp.jb, '$.items[*]'), 1) - 1 AS INTEGER) AS pos
       FROM rp JOIN ch ON rp.fetch_id = ch.fetch_id)
SELECT run_id, feed_id, page, pos, CAST(json_extract(item, '$.licenceID') AS BIGINT) AS licence_id, item FROM it"""


def fetch_register_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every page of every feed for every complete run of the reply
    log, replaying the runs' recorded replies through the fetcher
    (eight tasks, the fixed retry policy, waits counted but not slept)."""
    from ..operators.fetches import DEFAULT_ENDPOINT
    from ..sources import register_api as A

    pf, feeds = (tables.load(spark, data_dir, n) for n in ("page_fetches", "feeds"))
    _, _, status = page_selection(pf)
    runs = A.landed(complete_runs(status, feeds), "complete-runs")
    return A.fetch_register_pages(feeds, runs, DEFAULT_ENDPOINT, A.replay_transport,
                                  sleep=A.no_wait, scripts=A.recorded_scripts(pf, runs))
