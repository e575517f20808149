"""Fetching the paged register over HTTP, eight pages at a time, with retries.

The retry policy: an HTTP 429 waits 4 s and uses no attempt,
however often it comes; any other failure (transport error, another status, or a
200 whose body is not JSON other than null/false) waits 5 s and uses one;
three used attempts fail the page; the first valid reply ends it.

Pages are fetched by executors: a plan of pages is spread over
``parallelism`` partitions and each partition fetches its pages in a
``mapInPandas`` task.  The run goes in two waves: page 1 of every feed,
then pages 2..n once page 1 gave the count.  Replies are long, so a task takes
and hands on few at a time, however many pages it fetches.  The API key is read
on the executor from the environment variable named by ``key_env``, so it never
travels in a plan.  Fetched replies are landed before anything else reads them:
every action re-runs a source, and a lost executor would have pages fetched again.

The transport is a parameter: ``http_transport`` does a real GET; tests and
offline replays pass a transport that serves recorded replies.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..session import bounded_broadcast, work_dir
from .replies import page_count
from .tables import read_back

Reply = tuple[int | None, str | None]
Transport = Callable[[str, dict[str, str]], Reply]

# Request header that carries the subscription key of the register's API.
KEY_HEADER = "Ocp-Apim-Subscription-Key"

#: Bytes of page rows, with the replies that may stand beside them, that a task
#: hands to Python at a time.
BATCH_BYTES = 4 << 20

FETCH_SCHEMA = ("run_id long, feed_id long, page int, url string, http_status int, body string, "
                "outcome string, used_attempts int, rate_limited int, wait_seconds int")


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 3
    failure_wait_s: float = 5.0
    rate_limit_wait_s: float = 4.0


class PageFetchError(RuntimeError):
    """A page used up its attempts; the run must not be published."""


def is_valid_reply(status: int | None, body: str | None) -> bool:
    """Status 200 and a JSON body other than null or false."""
    if status != 200 or body is None:
        return False
    try:
        value = json.loads(body)
    except ValueError:
        return False
    return value is not None and value is not False


def http_transport(timeout_s: float = 60.0) -> Transport:
    """GET with redirects followed; a transport error gives (None, None)."""
    def get(url: str, headers: dict[str, str]) -> Reply:
        req = urllib.request.Request(url, headers=headers)
        try:
            with urllib.request.urlopen(req, timeout=timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None
    return get


def replies_to(url: str, headers: dict[str, str], transport: Transport, policy: RetryPolicy,
               sleep: Callable[[float], None] = time.sleep) -> Iterator[tuple]:
    """Request one page until a reply is valid or the attempts are used up, and
    give every reply: (attempt, time of the request, status, body, is valid)."""
    used = 0
    while used < policy.attempts:
        asked = datetime.now(timezone.utc)
        status, body = transport(url, headers)
        valid = is_valid_reply(status, body)
        yield used + 1, asked, status, body, valid
        if valid:
            return
        used += status != 429
        sleep(policy.rate_limit_wait_s if status == 429 else policy.failure_wait_s)


def fetch_one(url: str, headers: dict[str, str], transport: Transport, policy: RetryPolicy,
              sleep: Callable[[float], None] = time.sleep) -> dict:
    """Fetch one page under the retry policy; returns the last reply and the
    attempts, rate limits and waits spent."""
    used = limited = 0
    for _, _, status, body, valid in replies_to(url, headers, transport, policy, sleep):
        limited += status == 429
        used += status != 429 and not valid
    waited = limited * policy.rate_limit_wait_s + used * policy.failure_wait_s
    return dict(http_status=status, body=body, outcome="accepted" if valid else "failed", used_attempts=used,
                rate_limited=limited, wait_seconds=int(waited))


def page_url(base: str, query: str, page: int, page_size: int = 1000,
             grid_format: str = "LAT_LONG_NZGD2000_D2000") -> str:
    """Request URL of one page of one feed."""
    return f"{base}?page={page}&page-size={page_size}&{query}&gridRefDefault={grid_format}"


def _fetch_partitions(transport_factory: Callable[[object], Transport], policy: RetryPolicy, key_env: str | None,
                      sleep: Callable[[float], None] | None):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        headers = {}
        if key_env:
            key = os.environ.get(key_env)
            if not key:
                raise PageFetchError(f"environment variable {key_env} is not set")
            headers[KEY_HEADER] = key
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                got = fetch_one(row.url, headers, transport_factory(row), policy, sleep or time.sleep)
                out = dict(run_id=row.run_id, feed_id=row.feed_id, page=row.page, url=row.url, **got)
                yield pd.DataFrame([out], columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])
    return run


def dealt_pages(pages: DataFrame, parallelism: int) -> DataFrame:
    """The rows of wanted pages for ``parallelism`` tasks.  From now on the session
    hands rows to Python in batches bounded by bytes, not only by their number."""
    pages.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return pages.repartition(parallelism)


def fetch_plan(plan: DataFrame, transport_factory: Callable[[object], Transport], policy: RetryPolicy = RetryPolicy(),
               parallelism: int = 8, key_env: str | None = None,
               sleep: Callable[[float], None] | None = None) -> DataFrame:
    """Fetch every (run_id, feed_id, page, url) of ``plan`` on executors,
    ``parallelism`` tasks at a time.  ``transport_factory`` gets each plan
    row and returns the transport for that page."""
    return dealt_pages(plan, parallelism).mapInPandas(
        _fetch_partitions(transport_factory, policy, key_env, sleep), FETCH_SCHEMA)


def landed(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new folder and read back from there."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return read_back(rows, path)


def fetch_register_pages(feeds: DataFrame, runs: int | DataFrame, base: str,
                         transport_factory: Callable[[object], Transport],
                         policy: RetryPolicy = RetryPolicy(), parallelism: int = 8, page_size: int = 1000,
                         key_env: str | None = None, sleep: Callable[[float], None] | None = None,
                         scripts: DataFrame | None = None) -> DataFrame:
    """Fetch every page of every feed for one run, or for each ``run_id`` of a
    table: page 1 first, then pages 2..n from page 1's ``totalPages``.

    An incomplete run is never landed: when a page fails or a count is invalid,
    a single run raises ``PageFetchError``.  Of a table of runs only that run is
    left out, with all its pages; the other runs are returned whole.

    ``scripts`` (feed_id, page, script, and run_id if they differ by run)
    attaches recorded replies to the plan rows, for a transport that replays
    them instead of calling the service.
    """
    def with_scripts(plan: DataFrame) -> DataFrame:
        if scripts is None:
            return plan
        return plan.join(scripts, [c for c in ("run_id", "feed_id", "page") if c in scripts.columns], "left")

    def url(query, page):
        return F.concat(F.lit(f"{base}?page="), page.cast("string"), F.lit(f"&page-size={page_size}&"),
                        query, F.lit("&gridRefDefault=LAT_LONG_NZGD2000_D2000"))

    def fetched(plan: DataFrame) -> DataFrame:
        return landed(fetch_plan(with_scripts(plan), transport_factory, policy, parallelism, key_env, sleep), "fetched-pages")

    def without_failed(rows: DataFrame, failed: DataFrame, problem: str) -> DataFrame:
        if not isinstance(runs, DataFrame) and (page := failed.first()):
            raise PageFetchError(f"page {page['page']} of feed {page['feed_id']} {problem}")
        return rows.join(bounded_broadcast(failed.select("run_id").distinct()), "run_id", "left_anti").select(rows.columns)

    wanted = feeds.select("feed_id", "query")
    wanted = wanted.crossJoin(runs.select("run_id").dropna()) if isinstance(runs, DataFrame) \
        else wanted.withColumn("run_id", F.lit(runs).cast("long"))
    first = fetched(wanted.select("run_id", "feed_id", F.lit(1).alias("page"), url(F.col("query"), F.lit(1)).alias("url")))
    counts = landed(first.select("run_id", "feed_id", "page", "outcome", page_count(F.try_parse_json("body")).alias("c")), "page-counts")
    bad = counts.filter((F.col("outcome") != "accepted") | ~F.col("c.valid"))
    rest = without_failed(counts, bad, "failed or gave an invalid page count").filter(F.col("c.count") >= 2) \
        .join(feeds.select("feed_id", "query"), "feed_id") \
        .select("run_id", "feed_id", "query", F.explode(F.sequence(F.lit(2), F.col("c.count"))).alias("page"))
    others = fetched(rest.select("run_id", "feed_id", "page", url(F.col("query"), F.col("page")).alias("url")))
    failed = others.filter(F.col("outcome") != "accepted").select("run_id", "feed_id", "page")
    return without_failed(first.unionByName(others), failed.unionByName(bad.select(failed.columns)), "failed")


def live_transport(row) -> Transport:
    """Transport factory for the real service."""
    return http_transport()


def replay_transport(row) -> Transport:
    """Transport factory serving a plan row's recorded replies in order; when
    they run out, every further call is a transport error."""
    replies = list(row.script) if getattr(row, "script", None) is not None else []

    def get(url: str, headers: dict[str, str]) -> Reply:
        if not replies:
            return None, None
        r = replies.pop(0)
        return (None if pd.isna(r["http_status"]) else int(r["http_status"])), r["body"]
    return get


def recorded_scripts(page_fetches: DataFrame, runs: DataFrame) -> DataFrame:
    """(run_id, feed_id, page, script): the runs' logged replies per page, in request
    order, for ``replay_transport``.  A page's script is a handful of replies."""
    rows = page_fetches.join(runs, "run_id", "left_semi")
    return rows.groupBy("run_id", "feed_id", "page").agg(
        F.sort_array(F.collect_list(F.struct("requested_at", "fetch_id", "http_status", "body"))).alias("s")) \
        .select("run_id", "feed_id", "page", F.transform("s", lambda x: F.struct(
            x["http_status"].alias("http_status"), x["body"].alias("body"))).alias("script"))


# ---------------------------------------------------------------- the same fetch as a data source

class _PagesPartition(InputPartition):
    def __init__(self, pages: list[int]):
        self.pages = pages


class RegisterPagesReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.options = options

    def _fetcher(self):
        o = self.options
        policy = RetryPolicy(attempts=int(o.get("attempts", 3)))
        key_env = o.get("key_env")
        headers = {}
        if key_env:
            key = os.environ.get(key_env)
            if not key:
                raise PageFetchError(f"environment variable {key_env} is not set")
            headers[KEY_HEADER] = key
        transport = http_transport()
        size = int(o.get("page_size", 1000))
        return lambda p: fetch_one(page_url(o["url"], o.get("query", ""), p, size), headers, transport, policy)

    def partitions(self):
        first = self._fetcher()(1)
        if first["outcome"] != "accepted":
            raise PageFetchError("page 1 failed")
        doc = json.loads(first["body"])
        total = doc.get("totalPages") if isinstance(doc, dict) else None
        if total is None or total is False:
            n = 1
        elif isinstance(total, bool) or not str(total).isdigit() or int(total) < 1:
            raise PageFetchError(f"invalid page count {total!r}")
        else:
            n = int(total)
        k = max(1, min(int(self.options.get("parallelism", 8)), n))
        return [_PagesPartition(list(range(1 + i, n + 1, k))) for i in range(k)]

    def read(self, partition: _PagesPartition):
        fetch = self._fetcher()
        for p in partition.pages:
            got = fetch(p)
            if got["outcome"] != "accepted":
                raise PageFetchError(f"page {p} failed")
            yield (p, got["http_status"], got["body"])


class RegisterPagesSource(DataSource):
    """``spark.read.format("register_pages")`` with options ``url``,
    ``query``, ``key_env``, ``page_size`` and ``parallelism``: one row per
    page (page, http_status, body)."""

    @classmethod
    def name(cls) -> str:
        return "register_pages"

    def schema(self) -> str:
        return "page int, http_status int, body string"

    def reader(self, schema) -> DataSourceReader:
        return RegisterPagesReader(self.options)


def no_wait(seconds: float) -> None:
    """Sleep function for replays: the wait is counted, not spent."""
    return None
