"""Requests to the register's service and every reply to them, stored before use.

The log has the columns of ``page_fetches``, one row for each request, partitioned
by run.  A run is fetched in two waves: page 1 of every feed, then the pages that
page 1 announces.  Pages whose replies are in the log are not requested again, so a
fetch that was stopped goes on where it was.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field, replace

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import register_api as A
from . import replies as P
from .ledger import Ledger, read_folders, step_folder
from .tables import PAGE_FETCHES_SCHEMA

REPLY_SCHEMA = "run_id long, feed_id long, page int, attempt int, requested_at timestamp, http_status int, body string"


def key_from(name: str) -> Callable[[], str | None]:
    """The access key in an environment variable, read where requests are made."""
    return lambda: os.environ.get(name)


@dataclass(frozen=True)
class Service:
    """How pages are requested.

    ``transport`` gets the row of the wanted page and returns what does the
    request; ``prepare`` may add columns to these rows.  At most ``parallel``
    requests run at a time.
    """
    base: str
    key: Callable[[], str | None] = key_from("REGISTER_API_KEY")
    transport: Callable[[object], A.Transport] = A.live_transport
    prepare: Callable[[DataFrame], DataFrame] | None = lambda pages: pages
    policy: A.RetryPolicy = field(default_factory=A.RetryPolicy)
    sleep: Callable[[float], None] = time.sleep
    parallel: int = 8
    page_size: int = 1000


def requests(service: Service):
    """The function that requests the pages of a task and gives the replies to each
    page as soon as it is done with it."""
    def request(batches):
        key = service.key()
        if not key:
            raise A.PageFetchError("there is no access key for the service")
        for batch in batches:
            for page in batch.itertuples(index=False):
                url = A.page_url(service.base, page.query, page.page, service.page_size)
                rows = [(page.run_id, page.feed_id, page.page, attempt, asked, status, body) for attempt, asked, status, body, _
                        in A.replies_to(url, {A.KEY_HEADER: key}, service.transport(page), service.policy, service.sleep)]
                replies = pd.DataFrame(rows, columns=["run_id", "feed_id", "page", "attempt", "requested_at", "http_status", "body"])
                yield replies.astype({"http_status": "Int32"})
    return request


def request_pages(wanted: DataFrame, service: Service) -> DataFrame:
    """Every reply to the requests for the pages (run_id, feed_id, page, query)."""
    pages = A.dealt_pages(service.prepare(wanted), service.parallel)
    return pages.mapInPandas(requests(replace(service, prepare=None)), REPLY_SCHEMA)  # tables can't go to tasks


class ReplyLog:
    """The log stored in ``home``."""

    def __init__(self, spark: SparkSession, home: str):
        self.spark, self.home, self.ledger = spark, home.rstrip("/"), Ledger(spark, home)

    def replies(self) -> DataFrame:
        return read_folders(self.spark, self.ledger.folders().values(), PAGE_FETCHES_SCHEMA)

    def add(self, replies: DataFrame) -> None:
        """Store replies, each with an ID of its own."""
        step = self.ledger.next_step()
        # A stopped write may have left a folder for this step, so the name is new.
        folder = f"{step_folder(self.home, step)}-{uuid.uuid4().hex[:12]}"
        # The last 40 bits number the replies of a step: tasks and rows within them.
        row = F.monotonically_increasing_id()
        number = F.shiftleft(F.shiftright(row, 33), 27) + row.bitwiseAND(F.lit((1 << 27) - 1))
        replies.withColumn("fetch_id", F.lit(step << 40) + number).select(PAGE_FETCHES_SCHEMA.fieldNames()).write.parquet(folder)
        self.ledger.enter({step: folder}, step)

    def fetch(self, service: Service, feeds: DataFrame, runs: list[int]) -> None:
        """Request all pages of all feeds for the runs.  A page that fails stops no
        other one.  An invalid page count adds no pages."""
        if not service.key():
            raise A.PageFetchError("there is no access key for the service")
        queries = feeds.select("feed_id", "query")
        first = queries.withColumns({"run_id": F.explode(F.array(*[F.lit(r).cast("long") for r in runs])), "page": F.lit(1)})
        self._fetch_new(service, first)
        own = self.replies().filter(F.col("run_id").isin(runs) & (F.col("page") == 1))
        counts = P.page_one_counts(P.reply_flags(own), F.col("is_valid"))
        self._fetch_new(service, P.planned_pages(counts).filter("page > 1").join(queries, "feed_id"))

    def _fetch_new(self, service: Service, wanted: DataFrame) -> None:
        pages = wanted.join(self.replies().select(*P.PAGE_KEY).distinct(), P.PAGE_KEY, "left_anti")
        if not pages.isEmpty():
            self.add(request_pages(pages, service))
