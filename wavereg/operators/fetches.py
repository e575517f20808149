"""Queries over the raw reply log: validity, plans, completeness, retries.

The reply log holds every HTTP attempt of the runs that were fetched but not
yet landed.  Bodies are parsed once (see ``sources.replies``); everything
after that works on light columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import whole_seconds, whole_units
from ..session import bounded_broadcast, work_dir
from ..sources import replies as P
from ..sources import tables


def _load(spark, data_dir, *names):
    return [tables.load(spark, data_dir, n) for n in names]


# Reference SQL: the reply log with validity flags and page-1 counts.
PARSED_REPLIES_SQL = """
r0 AS (SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END AS jb FROM page_fetches),
rp AS (SELECT *,
  jb IS NOT NULL AND json_type(jb) <> 'NULL' AND NOT (json_type(jb) = 'BOOLEAN' AND trim(jb) = 'false') AS is_valid,
  coalesce(json_type(jb) = 'OBJECT', false) AS is_object,
  coalesce(json_type(jb) = 'OBJECT' AND json_type(jb, '$.items') = 'ARRAY', false) AS has_items,
  CASE WHEN json_type(jb) <> 'OBJECT' THEN NULL
       WHEN json_type(jb, '$.totalPages') IS NULL OR json_type(jb, '$.totalPages') = 'NULL' THEN 1
       WHEN json_type(jb, '$.totalPages') = 'BOOLEAN' THEN
            CASE WHEN CAST(json_extract(jb, '$.totalPages') AS VARCHAR) = 'false' THEN 1 END
       WHEN json_type(jb, '$.totalPages') = 'VARCHAR' THEN
            CASE WHEN regexp_full_match(json_extract_string(jb, '$.totalPages'), '[0-9]+')
                  AND TRY_CAST(json_extract_string(jb, '$.totalPages') AS INTEGER) > 0
                 THEN TRY_CAST(json_extract_string(jb, '$.totalPages') AS INTEGER) END
       WHEN json_type(jb, '$.totalPages') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN
            CASE WHEN CAST(json_extract(jb, '$.totalPages') AS DOUBLE) > 0
                  AND CAST(json_extract(jb, '$.totalPages') AS DOUBLE) = floor(CAST(json_extract(jb, '$.totalPages') AS DOUBLE))
                 THEN CAST(CAST(json_extract(jb, '$.totalPages') AS DOUBLE) AS INTEGER) END
  END AS tp_count
  FROM r0),
acc AS (SELECT run_id, feed_id, page, arg_max(fetch_id, (requested_at, fetch_id)) AS fetch_id
        FROM rp WHERE has_items GROUP BY 1, 2, 3),
pc AS (SELECT a.run_id, a.feed_id, rp.tp_count FROM acc a JOIN rp ON rp.fetch_id = a.fetch_id WHERE a.page = 1),
plan AS (SELECT run_id, feed_id, CAST(unnest(range(1, tp_count + 1)) AS INTEGER) AS page FROM pc WHERE tp_count IS NOT NULL),
pair AS (SELECT pc.run_id, pc.feed_id, pc.tp_count,
           pc.tp_count IS NOT NULL AND (SELECT count(*) FROM plan JOIN acc USING (run_id, feed_id, page)
                                        WHERE plan.run_id = pc.run_id AND plan.feed_id = pc.feed_id) = pc.tp_count AS complete
         FROM pc)
"""


# ---------------------------------------------------------------- reply validity

def validate_pages(page_fetches: DataFrame) -> DataFrame:
    """Per reply: valid (200 and JSON other than null/false) and has_items."""
    parsed = P.parse_replies(page_fetches)
    return parsed.select("fetch_id", "is_valid", "has_items")


def validate_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_pages(*_load(spark, data_dir, "page_fetches"))


VALIDATE_PAGES_SQL = "WITH " + PARSED_REPLIES_SQL + """
SELECT fetch_id, is_valid, has_items FROM rp"""


def quarantine_bad_replies(page_fetches: DataFrame) -> DataFrame:
    """Unusable replies with the first reason that applies, bodies kept."""
    parsed = P.parse_replies(page_fetches)
    reason = P.reply_reason(F.col("http_status"), F.col("body"), F.col("doc"), F.col("kind"),
                            F.col("has_items"))
    return parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull()).drop(
        "doc", "kind", "is_valid", "is_object", "has_items")


def quarantine_bad_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes unusable replies to their own table and returns (fetch_id,
    run_id, page, reason) read back from it."""
    (pf,) = _load(spark, data_dir, "page_fetches")
    out = work_dir(spark, "quarantine-replies")
    quarantine_bad_replies(pf).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("fetch_id", "run_id", "page", "reason")


QUARANTINE_BAD_REPLIES_SQL = "WITH " + PARSED_REPLIES_SQL + """
SELECT fetch_id, run_id, page,
  CASE WHEN http_status IS NULL THEN 'transport' WHEN http_status = 429 THEN 'rate_limited'
       WHEN http_status <> 200 THEN 'http_error' WHEN jb IS NULL THEN 'not_json'
       WHEN NOT is_valid THEN 'null_body' ELSE 'no_items' END AS reason
FROM rp WHERE NOT has_items"""


def flatten_items(page_fetches: DataFrame) -> DataFrame:
    """One row per item of every usable reply with its position, licence ID,
    holder and frequency text."""
    items = P.item_rows(P.parse_replies(page_fetches))
    it = F.col("item")
    return items.select("fetch_id", F.col("pos").cast("int").alias("pos"),
                        P.integral_id(it).alias("licence_id"),
                        P.item_text(it, "licensee").alias("licensee"),
                        P.item_text(it, "frequency").alias("frequency_text"))


def flatten_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_items(*_load(spark, data_dir, "page_fetches"))


ITEMS_SQL = """
items AS (SELECT fetch_id, run_id, feed_id, page, requested_at, unnest(json_extract(jb, '$.items[*]')) AS item,
                 CAST(generate_subscripts(json_extract(jb, '$.items[*]'), 1) - 1 AS INTEGER) AS pos
          FROM rp WHERE has_items)
"""

FLATTEN_ITEMS_SQL = "WITH " + PARSED_REPLIES_SQL + "," + ITEMS_SQL + """
SELECT fetch_id, pos,
  CASE WHEN json_type(item, '$.licenceID') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(item, '$.licenceID') AS BIGINT)
       WHEN json_type(item, '$.licenceID') = 'DOUBLE'
        AND CAST(json_extract(item, '$.licenceID') AS DOUBLE) = floor(CAST(json_extract(item, '$.licenceID') AS DOUBLE))
       THEN CAST(CAST(json_extract(item, '$.licenceID') AS DOUBLE) AS BIGINT) END AS licence_id,
  json_extract_string(item, '$.licensee') AS licensee,
  regexp_replace(json_extract_string(item, '$.frequency'), '\\.0$', '') AS frequency_text
FROM items"""


# ---------------------------------------------------------------- plans and completeness

def page_plan_status(page_fetches: DataFrame) -> DataFrame:
    """Per (run, feed): page count from page 1's latest 200 object reply and
    whether it is valid."""
    return P.page_one_counts(P.reply_flags(page_fetches), F.col("is_object"))


def page_plan(page_fetches: DataFrame) -> DataFrame:
    """Pages 1..count of every (run, feed) with a valid count."""
    return P.planned_pages(page_plan_status(page_fetches))


def checked_page_plan(page_fetches: DataFrame) -> DataFrame:
    """Pages 1..count of every (run, feed), failing the job when any count is
    invalid.

    The count of an invalid pair is ``raise_error``, and no filter on
    validity follows it, so the optimizer cannot skip the check and a
    caller that writes the plan never writes part of it.
    """
    status = page_plan_status(page_fetches)
    bad = F.concat(F.lit("invalid page count for run "), F.col("run_id").cast("string"),
                   F.lit(" feed "), F.col("feed_id").cast("string"))
    count = F.when(F.col("valid"), F.col("count")).otherwise(F.raise_error(bad))
    return status.select(*P.PAIR_KEY, F.explode(F.sequence(F.lit(1), count)).alias("page"))


def page_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pages of valid counts; runs with an invalid one are written, with
    the feed, to a table of failed runs."""
    status = page_plan_status(*_load(spark, data_dir, "page_fetches")).cache()
    status.filter(~F.col("valid")).select(*P.PAIR_KEY).write.parquet(work_dir(spark, "failed-runs"))
    return P.planned_pages(status)


PAGE_PLAN_SQL = "WITH " + PARSED_REPLIES_SQL + """,
p1 AS (SELECT run_id, feed_id, arg_max({'n': tp_count}, (requested_at, fetch_id)).n AS n FROM rp WHERE page = 1 AND is_object GROUP BY 1, 2)
SELECT run_id, feed_id, CAST(unnest(range(1, n + 1)) AS INTEGER) AS page FROM p1 WHERE n IS NOT NULL"""


def page_completeness(page_fetches: DataFrame, feeds: DataFrame) -> DataFrame:
    """Planned pages that never got an accepted reply, with attempts made.

    A (run, feed) whose page-1 count is missing or invalid plans page 1
    alone; a known feed with no reply in a run that has replies misses its
    page 1 with no attempts.
    """
    parsed = P.reply_flags(page_fetches)
    pairs = parsed.select(*P.PAIR_KEY).distinct()
    counts = P.page_one_counts(parsed, F.col("is_object"))
    n = F.when(F.col("valid"), F.col("count")).otherwise(F.lit(1))
    plan = pairs.join(counts, P.PAIR_KEY, "left").select(
        *P.PAIR_KEY, F.explode(F.sequence(F.lit(1), F.coalesce(n, F.lit(1)))).alias("page"))
    # A feed misses page 1 of every replying run it has no reply in.  The
    # list of replying runs is one scalar array (runs are hourly refreshes,
    # so it does not grow with the register), and each feed carries the set
    # of runs it replied in, so no run x feed product is formed.
    all_runs = parsed.agg(F.sort_array(F.collect_set("run_id"))).scalar()
    seen = pairs.groupBy("feed_id").agg(F.collect_set("run_id").alias("seen"))
    none = F.array().cast("array<bigint>")
    silent = feeds.select("feed_id").join(seen, "feed_id", "left").select(
        F.explode(F.array_except(all_runs, F.coalesce("seen", none))).alias("run_id"), "feed_id",
        F.lit(1).alias("page"))
    accepted = parsed.filter("has_items").select(*P.PAGE_KEY).distinct()
    missing = plan.unionByName(silent).distinct().join(accepted, P.PAGE_KEY, "left_anti")
    attempts = parsed.groupBy(*P.PAGE_KEY).agg(F.count(F.lit(1)).alias("attempts"))
    out = missing.join(attempts, P.PAGE_KEY, "left")
    return out.select(*P.PAIR_KEY, F.col("page").cast("int").alias("page"),
                      F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"))


def page_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_completeness(*_load(spark, data_dir, "page_fetches", "feeds"))


PAGE_COMPLETENESS_SQL = "WITH " + PARSED_REPLIES_SQL + """,
pairs AS (SELECT DISTINCT run_id, feed_id FROM rp),
p1 AS (SELECT run_id, feed_id, arg_max({'n': tp_count}, (requested_at, fetch_id)).n AS n FROM rp WHERE page = 1 AND is_object GROUP BY 1, 2),
pl AS (SELECT pairs.run_id, pairs.feed_id, CAST(unnest(range(1, coalesce(p1.n, 1) + 1)) AS INTEGER) AS page
       FROM pairs LEFT JOIN p1 USING (run_id, feed_id)
       UNION SELECT r.run_id, f.feed_id, 1 FROM (SELECT DISTINCT run_id FROM rp) r CROSS JOIN feeds f
       WHERE NOT EXISTS (SELECT 1 FROM pairs WHERE pairs.run_id = r.run_id AND pairs.feed_id = f.feed_id))
SELECT pl.run_id, pl.feed_id, pl.page, (SELECT count(*) FROM rp WHERE rp.run_id = pl.run_id AND rp.feed_id = pl.feed_id AND rp.page = pl.page) AS attempts
FROM pl WHERE NOT EXISTS (SELECT 1 FROM rp WHERE rp.run_id = pl.run_id AND rp.feed_id = pl.feed_id AND rp.page = pl.page AND rp.has_items)"""


DEFAULT_ENDPOINT = "https://register.example/v1/licences"
# Coordinate format requested with every page.
GRID_FORMAT = "LAT_LONG_NZGD2000_D2000"


def page_locator(base: str, page, query, page_size: int = 1000):
    """Request URL and landing file name of one page (columns in, columns out)."""
    url = F.concat(F.lit(base), F.lit("?page="), page.cast("string"),
                   F.lit(f"&page-size={page_size}&"), query, F.lit(f"&gridRefDefault={GRID_FORMAT}"))
    name = F.concat(F.lit("page_"), page.cast("string"), F.lit(".json"))
    return url, name


def page_locators(page_fetches: DataFrame, feeds: DataFrame, base: str = DEFAULT_ENDPOINT,
                  page_size: int = 1000) -> DataFrame:
    """URL and file name of each distinct requested page of a known feed."""
    pages = page_fetches.select(*P.PAGE_KEY).distinct()
    joined = pages.join(bounded_broadcast(feeds.select("feed_id", "query")), "feed_id", "inner")
    url, name = page_locator(base, F.col("page"), F.col("query"), page_size)
    return joined.select("run_id", "feed_id", "page", url.alias("url"), name.alias("file_name"))


def page_locators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_locators(*_load(spark, data_dir, "page_fetches", "feeds"))


PAGE_LOCATORS_SQL = """
SELECT DISTINCT p.run_id, p.feed_id, p.page,
  'https://register.example/v1/licences?page=' || p.page || '&page-size=1000&' || f.query || '&gridRefDefault=LAT_LONG_NZGD2000_D2000' AS url,
  'page_' || p.page || '.json' AS file_name
FROM page_fetches p JOIN feeds f ON p.feed_id = f.feed_id"""


def total_pages_conflicts(page_fetches: DataFrame) -> DataFrame:
    """(run, feed) pairs whose accepted replies disagree on ``totalPages``.

    Replies that don't count have a null total instead of being filtered out: a
    filter moves below the parsing and parses each body again for every mention.
    """
    total = F.when(F.col("has_items"), P.total_pages_value(F.col("doc")))
    totals = P.parse_replies(page_fetches).select(*P.PAGE_KEY, total.alias("t"))
    per = totals.groupBy(*P.PAIR_KEY).agg(
        F.min("t").alias("min_total"), F.max("t").alias("max_total"),
        F.count_distinct(F.when(F.col("t").isNotNull(), F.col("page"))).alias("pages_seen"))
    return per.filter(F.col("min_total") != F.col("max_total"))


def total_pages_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_pages_conflicts(*_load(spark, data_dir, "page_fetches"))


TOTAL_PAGES_CONFLICTS_SQL = "WITH " + PARSED_REPLIES_SQL + """,
t AS (SELECT run_id, feed_id, page,
        CASE WHEN json_type(jb, '$.totalPages') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(jb, '$.totalPages') AS INTEGER)
             WHEN json_type(jb, '$.totalPages') = 'VARCHAR' AND regexp_full_match(json_extract_string(jb, '$.totalPages'), '[0-9]+')
             THEN TRY_CAST(json_extract_string(jb, '$.totalPages') AS INTEGER) END AS t
      FROM rp WHERE has_items)
SELECT run_id, feed_id, min(t) AS min_total, max(t) AS max_total, count(DISTINCT page) AS pages_seen
FROM t WHERE t IS NOT NULL GROUP BY 1, 2 HAVING min(t) <> max(t)"""


def item_key_inventory(page_fetches: DataFrame) -> DataFrame:
    """How many items carry each top-level key per run, and how many hold
    null there, over the latest 200 object reply of each page."""
    parsed = P.parse_replies(page_fetches)
    chosen = P.latest_per_page(parsed, F.col("is_object"))
    items = P.pick(parsed, chosen).select("run_id", F.explode(F.try_variant_get("doc", "$.items", "array<variant>")).alias("item"))
    # An item that is no object has no keys, and leaves those of the others alone.
    objects = items.filter(F.schema_of_variant("item").startswith("OBJECT"))
    keys = objects.select("run_id", F.explode(F.from_json(F.to_json("item"), "map<string,variant>")).alias("key", "value"))
    return keys.groupBy("run_id", "key").agg(
        F.count(F.lit(1)).alias("items_with_key"),
        F.count(F.when(F.is_variant_null("value"), 1)).alias("null_values"))


def item_key_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_key_inventory(*_load(spark, data_dir, "page_fetches"))


ITEM_KEY_INVENTORY_SQL = "WITH " + PARSED_REPLIES_SQL + """,
ch AS (SELECT arg_max(fetch_id, (requested_at, fetch_id)) AS fetch_id FROM rp WHERE is_object GROUP BY run_id, feed_id, page),
it AS (SELECT rp.run_id, unnest(json_extract(jb, '$.items[*]')) AS item FROM rp JOIN ch ON rp.fetch_id = ch.fetch_id
       WHERE json_type(jb, '$.items') = 'ARRAY'),
k AS (SELECT run_id, item, unnest(json_keys(item)) AS key FROM it WHERE json_type(item) = 'OBJECT')
SELECT run_id, key, count(*) AS items_with_key,
  count(*) FILTER (WHERE json_type(json_extract(item, '$."' || key || '"')) = 'NULL') AS null_values
FROM k GROUP BY 1, 2"""


# ---------------------------------------------------------------- attempts and retries

def fetch_error_stats(page_fetches: DataFrame) -> DataFrame:
    """Reply outcomes per run and feed."""
    parsed = P.parse_replies(page_fetches)
    s = F.col("http_status")
    ok = F.col("has_items")
    return parsed.groupBy(*P.PAIR_KEY).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(ok, 1)).alias("ok"),
        F.count(F.when(s == 429, 1)).alias("rate_limited"),
        F.count(F.when((s >= 500) & (s <= 599), 1)).alias("server_errors"),
        F.count(F.when(s.isNull(), 1)).alias("transport_errors"),
        F.count(F.when((s == 200) & ~ok, 1)).alias("bad_bodies"),
        F.count_distinct("page").alias("pages"),
        F.min("requested_at").alias("first_request"), F.max("requested_at").alias("last_request"))


def fetch_error_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_error_stats(*_load(spark, data_dir, "page_fetches"))


FETCH_ERROR_STATS_SQL = "WITH " + PARSED_REPLIES_SQL + """
SELECT run_id, feed_id, count(*) AS attempts, count(*) FILTER (WHERE has_items) AS ok,
  count(*) FILTER (WHERE http_status = 429) AS rate_limited,
  count(*) FILTER (WHERE http_status BETWEEN 500 AND 599) AS server_errors,
  count(*) FILTER (WHERE http_status IS NULL) AS transport_errors,
  count(*) FILTER (WHERE http_status = 200 AND NOT has_items) AS bad_bodies,
  count(DISTINCT page) AS pages, min(requested_at) AS first_request, max(requested_at) AS last_request
FROM rp GROUP BY 1, 2"""

RATE_LIMIT_WAIT_S = 4
FAILURE_WAIT_S = 5
MAX_ATTEMPTS = 3


def fetch_outcomes(page_fetches: DataFrame, attempts: int = MAX_ATTEMPTS,
                   rate_wait: int = RATE_LIMIT_WAIT_S, fail_wait: int = FAILURE_WAIT_S) -> DataFrame:
    """Replay the retry policy over the logged replies of each page.

    A 429 waits ``rate_wait`` seconds and uses no attempt; any other failure
    waits ``fail_wait`` seconds and uses one; ``attempts`` failures fail the
    page; the first valid reply accepts it and uses none.
    Replies after the end are ignored; a page whose replies run out first is
    ``open``.  The window is per page, a handful of light rows.
    """
    parsed = P.parse_replies(page_fetches).select(
        *P.PAGE_KEY, "fetch_id", "requested_at", "http_status", "is_valid")
    order = Window.partitionBy(*P.PAGE_KEY).orderBy("requested_at", "fetch_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rl = F.coalesce(F.col("http_status") == 429, F.lit(False))
    fail = ~F.col("is_valid") & ~rl
    marked = parsed.withColumn("rl", rl).withColumn("fail", fail) \
        .withColumn("fails_upto", F.sum(F.col("fail").cast("int")).over(upto)) \
        .withColumn("ended_before", F.coalesce(F.max(
            (F.col("is_valid") | (F.col("fail") & (F.col("fails_upto") >= attempts))).cast("int")
        ).over(before), F.lit(0)))
    live = marked.filter(F.col("ended_before") == 0)
    per = live.groupBy(*P.PAGE_KEY).agg(
        F.max(F.col("is_valid").cast("int")).alias("accepted"),
        F.sum(F.col("fail").cast("int")).alias("fails"),
        F.sum(F.col("rl").cast("int")).alias("rate_limited"))
    outcome = (F.when(F.col("accepted") == 1, "accepted")
               .when(F.col("fails") >= attempts, "failed").otherwise("open"))
    return per.select(
        *P.PAGE_KEY, outcome.alias("outcome"),
        F.col("fails").cast("int").alias("used_attempts"),
        F.col("rate_limited").cast("int").alias("rate_limited"),
        (F.col("rate_limited") * rate_wait + F.col("fails") * fail_wait).cast("int").alias("wait_seconds"))


def fetch_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fetch_outcomes(*_load(spark, data_dir, "page_fetches"))


def late_replies(page_fetches: DataFrame, fetch_runs: DataFrame) -> DataFrame:
    """Replies logged after their run ended (or, for an unfinished run, after
    the next run was scheduled), with whole minutes late."""
    order = Window.orderBy("scheduled_at", "run_id")
    runs = fetch_runs.select("run_id", "completed_at",
                             F.lead("scheduled_at").over(order).alias("next_at"))
    bound = F.coalesce("completed_at", "next_at")
    runs = runs.select("run_id", bound.alias("bound"))
    joined = page_fetches.select("fetch_id", "run_id", "page", "requested_at").join(
        bounded_broadcast(runs), "run_id", "inner")
    late = joined.filter(F.col("requested_at") > F.col("bound"))
    return late.select("fetch_id", "run_id", "page",
                       whole_units("requested_at", "bound", 60_000_000).alias("minutes_late"))


def late_replies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_replies(*_load(spark, data_dir, "page_fetches", "fetch_runs"))


LATE_REPLIES_SQL = """
WITH r AS (SELECT run_id, coalesce(completed_at, lead(scheduled_at) OVER (ORDER BY scheduled_at, run_id)) AS bound
           FROM fetch_runs)
SELECT p.fetch_id, p.run_id, p.page,
  CAST(floor((epoch_us(p.requested_at) - epoch_us(r.bound)) / 60000000) AS BIGINT) AS minutes_late
FROM page_fetches p JOIN r ON p.run_id = r.run_id WHERE p.requested_at > r.bound"""


def run_health(fetch_runs: DataFrame, assignments: DataFrame, page_fetches: DataFrame) -> DataFrame:
    """Per run: timing, outcome, rows landed and fetch attempts."""
    landed = assignments.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.count_distinct("landed_at").alias("landings"))
    s = F.col("http_status")
    fetched = page_fetches.select("run_id", "http_status").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("fetch_attempts"),
        F.count(F.when(s.isNull() | (s != 200), 1)).alias("failed_attempts"))
    out = fetch_runs.join(landed, "run_id", "left").join(fetched, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id", "trigger", whole_seconds("started_at", "scheduled_at").alias("start_delay_s"),
        whole_seconds("completed_at", "started_at").alias("duration_s"),
        F.col("completed_at").isNotNull().alias("completed"),
        F.coalesce("landed_rows", zero).alias("landed_rows"), F.coalesce("landings", zero).alias("landings"),
        F.coalesce("fetch_attempts", zero).alias("fetch_attempts"),
        F.coalesce("failed_attempts", zero).alias("failed_attempts"))


def run_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_health(*_load(spark, data_dir, "fetch_runs", "assignments", "page_fetches"))


RUN_HEALTH_SQL = """
WITH l AS (SELECT run_id, count(*) AS landed_rows, count(DISTINCT landed_at) AS landings FROM assignments GROUP BY 1),
f AS (SELECT run_id, count(*) AS fetch_attempts, count(*) FILTER (WHERE http_status IS NULL OR http_status <> 200) AS failed_attempts
      FROM page_fetches GROUP BY 1)
SELECT r.run_id, r.trigger,
  CAST(floor((epoch_us(started_at) - epoch_us(scheduled_at)) / 1000000) AS BIGINT) AS start_delay_s,
  CAST(floor((epoch_us(completed_at) - epoch_us(started_at)) / 1000000) AS BIGINT) AS duration_s,
  completed_at IS NOT NULL AS completed, coalesce(landed_rows, 0) AS landed_rows, coalesce(landings, 0) AS landings,
  coalesce(fetch_attempts, 0) AS fetch_attempts, coalesce(failed_attempts, 0) AS failed_attempts
FROM fetch_runs r LEFT JOIN l ON r.run_id = l.run_id LEFT JOIN f ON r.run_id = f.run_id"""
