"""Allow and block urls by host and path rules.

A rule such as ``example.org/es/`` fits its host and all subdomains when the
url's path starts with the rule's path; the longest fitting rule decides.

Both sides are written as canonical keys, the host's labels reversed and
followed by the path (``org.example/es/``), so that a rule covers one interval
of keys.  A url is looked up once under each of its parent domains.  The join
is a sorted sweep over rule starts, rule ends and urls together:

1. within a domain the rules' intervals are nested.  A running sum of +1 at
   starts and -1 at ends gives the height of the stack, and the newest start
   at that height is the rule on top of it;
2. starts, ends and urls are range-partitioned by key and sorted; each url
   takes the rule on top of the stack at its place.  A range starts with the
   rule that the ranges before it left on top.

Only DataFrame functions are used, and a frequent host or url is spread over
as many ranges as it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import load, lower_ascii, stored

#: (rule, verdict) of the stored pages' filter.
PAGE_RULES = [("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"),
              ("com/fr/", "allow"), ("com/de/", "block")]

ON_TOP = "struct<rule:string,verdict:string>"


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """(rule, verdict) rows from a list."""
    rows = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in rules])
    return spark.range(1).select(F.inline(rows))


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (after ``://``, lower-cased) and ``path``; both are empty
    for a null url and for one without ``://``."""
    at = F.instr(F.col(url), "://")
    rest = F.when(at > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    return pages.withColumns({"host": lower_ascii(F.regexp_extract(rest, "^[^/?#]*", 0)),
                              "path": F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)})


def _reversed_labels(host):
    return F.reverse(F.split(host, r"\."))


def stack_changes(rules: DataFrame) -> DataFrame:
    """(key, top): the rule on top of the stack from each key on; an empty
    ``top`` where the last open rule ends."""
    parts = rules.filter(F.col("rule").isNotNull()).withColumns({
        "domain": F.array_join(_reversed_labels(lower_ascii(F.regexp_extract("rule", "^[^/]*", 0))), "."),
        # A rule without a path fits every path.
        "path": F.regexp_extract(F.concat("rule", F.lit("/")), "^[^/]*(/.*?)/?$", 1)})
    # Of rules for the same place the blocking one counts.
    single = parts.groupBy("domain", "path").agg(F.max(F.struct("verdict", "rule")).alias("r"))
    key = F.encode(F.concat("domain", "path"), "UTF-8")
    top = F.struct("r.rule", "r.verdict")
    # 0xFF sorts behind every text that goes on from the key.
    events = single.select("domain", key.alias("key"), F.lit(1).alias("step"), top.alias("opened")).unionByName(
        single.select("domain", F.concat(key, F.unhex(F.lit("FF"))).alias("key"), F.lit(-1).alias("step"),
                      F.lit(None).cast(ON_TOP).alias("opened")))
    # At equal keys the outer rule, with the shorter start, ends last.
    sweep = Window.partitionBy("domain").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    level = Window.partitionBy("domain", "height").orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    nothing = F.struct(F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    return events.withColumn("height", F.sum("step").over(sweep)) \
        .withColumn("newest", F.last("opened", ignorenulls=True).over(level)) \
        .select("key", F.when(F.col("height") > 0, F.col("newest")).otherwise(nothing).alias("top"))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest rule that fits (null if none does, and then the
    verdict is ``default``).  Every row stays, repeated ones too; columns of
    the input with one of the four names are replaced.  Urls without host or
    path fit no rule.
    """
    pages = with_host_and_path(pages.drop("rule", "verdict"), url)
    places = pages.select("host", "path").distinct()
    labels = _reversed_labels(F.col("host"))
    # One key for each parent domain: org, org.example, org.example.www.
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, F.lit(1), i), "."))
    looked_up = places.filter((F.col("host") != "") & (F.col("path") != "")) \
        .select("host", "path", F.explode(domains).alias("domain")) \
        .select(F.encode(F.concat("domain", "path"), "UTF-8").alias("key"), F.lit(None).cast(ON_TOP).alias("top"),
                F.struct("host", "path").alias("place"))
    changes = stack_changes(rules).withColumn("place", F.lit(None).cast("struct<host:string,path:string>"))
    ranged = looked_up.unionByName(changes).repartitionByRange("key", F.col("place").asc_nulls_first())
    ranged = stored(ranged.withColumn("range", F.spark_partition_id()), "url-sweep")

    left_on_top = ranged.groupBy("range").agg(F.max_by("top", F.when(F.col("top").isNotNull(), F.col("key"))).alias("left"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = left_on_top.select("range", F.last("left", ignorenulls=True).over(earlier).alias("carried"))
    inside = Window.partitionBy("range").orderBy("key", F.col("place").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    found = ranged.withColumn("newest", F.last("top", ignorenulls=True).over(inside)) \
        .filter(F.col("place").isNotNull()).join(carried, "range") \
        .withColumn("hit", F.coalesce("newest", "carried")).filter(F.col("hit.rule").isNotNull())
    longest = found.groupBy("place").agg(F.max(F.struct(F.length("hit.rule").alias("n"), "hit")).alias("best")) \
        .select("place.host", "place.path", "best.hit.rule", "best.hit.verdict")
    return pages.join(longest, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored page's url with the rule that decides on it."""
    pages = load(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).select("page_id", "host", "path", "rule", "verdict")


JUDGED_PAGES_SQL = r"""
WITH parts AS (
  SELECT page_id, regexp_extract(url, '^.*?://([^/?#]*)', 1) AS raw, regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1) AS path FROM pages),
urls AS (SELECT page_id, coalesce(translate(raw, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS host,
                coalesce(path, '') AS path FROM parts),
rules(h, p, verdict) AS (VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
                                ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
fits AS (SELECT page_id, arg_max(h || p, length(h || p)) AS rule, arg_max(verdict, length(h || p)) AS verdict
         FROM urls JOIN rules ON ends_with('.' || host, '.' || h) AND starts_with(path, p) GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM urls LEFT JOIN fits USING (page_id)"""
