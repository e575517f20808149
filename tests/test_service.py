"""From the service's replies to published files, on scripted replies made up here."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from oracle import compare
from wavereg.plans import history, page_records, publishing
from wavereg.sources import page_files, register_api, tables
from wavereg.sources.ledger import Ledger
from wavereg.sources.reply_log import ReplyLog, Service
from wavereg.streaming import changes
from wavereg.streaming import jobs as streaming

AT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
ITEM = '{"licenceID": %d, "licensee": "%s", "location": "HILL", "licensee": "LAST %s", "tag": 1}'


def page(total, *ids):
    return 200, '{"totalPages": %s, "items": [%s]}' % (total, ", ".join(ITEM % (i, "A", i % 2) for i in ids))


# Runs 1 and 2 are complete; in run 3 a page fails, in run 4 the count is invalid.
SCRIPTS = {
    (1, 1, 1): [(429, "")] * 4 + [page('"2"', 5, 4)], (1, 1, 2): [(500, ""), (200, "null"), page(2, 3)], (1, 2, 1): [page(1)],
    (2, 1, 1): [page(1, 9)], (2, 2, 1): [page(1, 8, 8)],
    (3, 1, 1): [page(2, 7)], (3, 1, 2): [(500, "")] * 3 + [page(2, 1)], (3, 2, 1): [page(1, 6)],
    (4, 1, 1): [page("2.5", 7)], (4, 2, 1): [page(1, 7)],
}
REQUESTS = {1: (9, 4, 0, True, 3), 2: (2, 0, 0, True, 3), 3: (5, 0, 1, False, 0), 4: (2, 0, 0, False, 0)}


@pytest.fixture(scope="module")
def meta(spark):
    hours = [AT + dt.timedelta(hours=i) for i in range(5)]
    runs = spark.createDataFrame([(i, t, t, t, "schedule", 1000, "CURRENT", "TRN") for i, t in enumerate(hours)], tables.FETCH_RUNS_SCHEMA)
    feeds = spark.createDataFrame([(i, f"D{i}", f"district=D{i}", AT) for i in (1, 2)], tables.FEEDS_SCHEMA)
    return runs, feeds


def scripted(spark, scripts, **options):
    rows = [(*key, [{"http_status": s, "body": b} for s, b in replies]) for key, replies in scripts.items()]
    table = spark.createDataFrame(rows, "run_id long, feed_id long, page int, script array<struct<http_status:int, body:string>>")
    return Service("https://register.example/v1", transport=register_api.replay_transport, sleep=register_api.no_wait,
                   prepare=lambda pages: pages.join(table, ["run_id", "feed_id", "page"], "left"), **({"key": lambda: "made up"} | options))


def replies(spark, *rows):
    """Stored replies (fetch_id, run_id, feed_id, page, (status, body)), asked for in the order of their IDs."""
    return spark.createDataFrame([(i, run, feed, number, 1, AT + dt.timedelta(seconds=i), *reply) for i, run, feed, number, reply in rows],
                                 tables.PAGE_FETCHES_SCHEMA)


def test_from_the_service_to_published_files(spark, meta, tmp_path):
    runs, feeds = meta
    home = str(tmp_path)
    found = publishing.refresh_from_service(scripted(spark, SCRIPTS), feeds, runs, [1, 2, 3, 4], home, "service_licences")
    assert {r.run_id: tuple(r)[1:] for r in found.collect()} == REQUESTS
    log = ReplyLog(spark, f"{home}/replies").replies()
    assert log.count() == log.select("fetch_id").distinct().count() == sum(r[0] for r in REQUESTS.values())
    assert log.filter("requested_at is null").isEmpty()
    for name in ("bronze", "silver_csv", "silver_json", "summary", "leaderboard"):
        assert sorted(f for f in os.listdir(f"{home}/published/step-0/{name}") if "=" in f) == ["run_id=1", "run_id=2"]
    # The newest published run, and of a repeated key the last value.
    assert sorted((r.licenceId, r.licensee) for r in spark.table("service_licences").collect()) == [("8", "LAST 0")] * 2 + [("9", "LAST 1")]
    # Fetching again requests nothing that the log has.
    again = publishing.refresh_from_service(scripted(spark, {}), feeds, runs, [1, 2, 3, 4], home, "service_licences")
    assert {r.run_id: tuple(r)[1:] for r in again.collect()} == REQUESTS


def test_no_request_without_a_key(spark, meta, tmp_path):
    runs, feeds = meta
    with pytest.raises(register_api.PageFetchError):
        publishing.refresh_from_service(scripted(spark, SCRIPTS, key=lambda: None), feeds, runs, [1], str(tmp_path))
    assert os.listdir(tmp_path) == []


def test_published_files_follow_late_and_unordered_replies(spark, meta, tmp_path):
    runs, feeds = meta
    source, out = str(tmp_path / "replies"), str(tmp_path / "out")

    def after(*rows):
        """What is published after these replies; every call restarts the stream."""
        replies(spark, *rows).coalesce(1).write.mode("append").parquet(source)
        stream = streaming.table_stream(spark, source, "page_fetches")
        found = streaming.publish_runs_stream(stream, runs, feeds, out, "streamed_licences")
        landed = streaming.land_pages_stream(spark, stream, str(tmp_path / "landed"))
        return {r.run_id: (r.csv_rows, r.json_rows, r.table_rows) for r in found.collect()}, \
            sorted((r.run_id, r.feed_id, r.licence_id) for r in landed.collect())
    assert after((1, 2, 1, 1, page(1, 9))) == ({}, [(2, 1, 9)])
    assert after((2, 2, 2, 1, page(1, 8, 7))) == ({2: (3, 3, 3)}, [(2, 1, 9), (2, 2, 7), (2, 2, 8)])
    # An older run comes last and leaves the table; the first of its replies is late.
    assert after((9, 1, 1, 1, page(1, 5)), (8, 1, 1, 1, page(1)), (7, 1, 2, 1, page(1)))[0] == {1: (1, 1, None), 2: (3, 3, 3)}
    # A later reply renews a page, an earlier one doesn't.
    assert after((20, 2, 1, 1, page(1, 9, 6)), (0, 2, 2, 1, page(1)))[0] == {1: (1, 1, None), 2: (4, 4, 4)}
    # Page 1 now announces another page: until it comes, the run is withdrawn.
    found, landed = after((21, 2, 1, 1, page(2, 9)))
    assert found == {1: (1, 1, 1)} and landed == [(1, 1, 5), (2, 2, 7), (2, 2, 8)]
    assert after((22, 2, 1, 2, page(2, 1)))[0] == {1: (1, 1, None), 2: (4, 4, 4)}


def test_page_files_come_back_and_damaged_ones_are_named(spark, tmp_path):
    pages = spark.createDataFrame([("run_id=1/feed_id=2", 10, page(1, 5, 5)[1].replace(",", ",\n")), ("run_id=1/feed_id=2", 9, page(1)[1])],
                                  "folder string, page int, body string")
    path = str(tmp_path / "pages")
    page_files.write_page_files(pages, path)
    (tmp_path / "pages" / "run_id=1" / "page_3.tmp.7").write_text("{")
    found = page_records.combine_page_files(spark, path, str(tmp_path / "records"))
    assert sorted(tuple(r)[:6] for r in found.collect()) == [(1, 2, 10, 0, 5, "LAST 1"), (1, 2, 10, 1, 5, "LAST 1")]
    for i, body in enumerate(["", '{"items": [1', '{"totalPages": 1}', "null"]):
        (tmp_path / "pages" / "run_id=1" / "feed_id=2" / "page_11.json").write_text(body)
        with pytest.raises(Exception, match="run_id=1/feed_id=2/page_11.json"):
            page_records.combine_page_files(spark, path, str(tmp_path / f"records-{i}"))


def test_a_failed_write_leaves_no_page_files(spark, tmp_path):
    pages = spark.range(4, numPartitions=4).select(F.lit("a").alias("folder"), F.col("id").cast("int").alias("page"),
                                                   F.when(F.col("id") < 3, "{}").alias("body"))
    with pytest.raises(Exception):
        page_files.write_page_files(pages, str(tmp_path))
    assert page_files.read_page_files(spark, str(tmp_path)).isEmpty()
    assert [f for f in os.listdir(tmp_path) if not f.startswith("_")] == []


def test_mirrored_runs_hold_each_record_in_order(spark, sf_dir, tmp_path, monkeypatch):
    from wavereg.operators import records as R
    records = R.published_records(tables.assignments(spark, sf_dir), tables.fetch_runs(spark, sf_dir)).filter("run_id % 5 = 0").cache()
    files = page_records.mirror_runs(records, str(tmp_path)).collect()
    sizes = {r.run_id: r["count"] for r in records.groupBy("run_id").count().collect()}
    assert {r.run_id for r in files} == set(sizes)
    for run, size in sizes.items():
        own = sorted(r for r in files if r.run_id == run)
        assert [r.items for r in own] == [1000] * (size // 1000) + [size % 1000] * (size % 1000 > 0)
        assert {r.total_pages for r in own} == {len(own)}
    run = max(sizes)
    items = [i for n in range(1, sum(r.run_id == run for r in files) + 1)
             for i in json.loads((tmp_path / "step-0" / "pages" / f"run_id={run}" / f"page_{n}.json").read_text())["items"]]
    want = records.filter(F.col("run_id") == run).orderBy(F.desc_nulls_last("licence_id"), "feed_id", "page", "pos").collect()
    assert [(i["licenceID"], i["licensee"], i["frequency"]) for i in items] == [(r.licence_id, r.licensee, r.frequency) for r in want]
    before = sorted(map(tuple, files))
    monkeypatch.setattr(page_records, "write_page_files", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        page_records.mirror_runs(records.limit(1), str(tmp_path))
    assert sorted(map(tuple, page_records.mirrored_pages(spark, str(tmp_path)).collect())) == before


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_added_history_matches_reference_sql(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    added = history.extend_register_history_job(spark, data_dir)
    keys = F.size(F.json_object_keys("extra"))
    assert compare(added.withColumn("extra_keys", F.coalesce(F.when(F.col("extra").isNotNull(), keys), F.lit(0))).drop("extra"), data_dir,
                   history.EXTEND_REGISTER_HISTORY_SQL) is None


def test_history_is_one_table_of_earlier_and_added_runs(spark, small_dir, meta, tmp_path):
    earlier, home = tables.table_path(small_dir, "assignments"), str(tmp_path)
    log = replies(spark, (1, 1, 1, 1, page(1, 5)), (2, 1, 2, 1, page(1)), (3, 2, 1, 1, page(1, 6)))
    assert [(r.run_id, r.licence_id, r.extra) for r in history.extend_history(log, meta[1], home, earlier).collect()] == [(1, 5, '{"tag":1}')]
    assert history.read_register_history(spark, home).count() == spark.read.parquet(earlier).count() + 1
    later = log.unionByName(replies(spark, (4, 2, 2, 1, page(1, 7))))
    assert {r.run_id for r in history.extend_history(later, meta[1], home, earlier).collect()} == {1, 2}
    assert set(Ledger(spark, home).folders()) == {history.EARLIER, "1", "2"}


def test_changes_follow_the_service_hour_by_hour(spark, meta, tmp_path):
    runs, feeds = meta
    source, home = str(tmp_path / "hours"), str(tmp_path / "out")
    os.makedirs(f"{home}/replies/step-0")  # left by a fetch that was stopped
    item = '{"licenceID": %s, "licensee": "%s", "frequency": %s}'

    def served(*items):
        return [(200, '{"items": [%s]}' % ", ".join(item % i for i in items))]
    scripts = {(run, 2, 1): served() for run in range(5)} | {
        (1, 1, 1): served((1, "A", "5"), (2, "A", "5"), (3, "A", "5"), (3, "LATER", "5")),
        (2, 1, 1): served((1, "A", "5"), (2, "A", "null"), (4, "A", "5"), ("4.5", "A", "5"), ('"6"', "A", "5")),
        (3, 1, 1): [(500, "")] * 3 + served((9, "A", "5")),
        (4, 1, 1): served((1, "A", "5.0"), (2, "A", "null"), (4, "A", '"5"'))}

    def after(*hours):
        """All changes once these hours came; every call restarts the stream."""
        runs.filter(F.col("run_id").isin(list(hours))).coalesce(1).write.mode("append").parquet(source)
        stream = streaming.table_stream(spark, source, "fetch_runs")
        found = changes.register_changes_stream(stream, scripted(spark, scripts), feeds, home)
        return sorted((r.run_id, r.prev_run_id, r.licence_id, r.change) for r in found.collect())
    assert after(1) == []
    to_4 = [(4, 1, 2, "changed"), (4, 1, 3, "removed"), (4, 1, 4, "added")]
    assert after(3, 4) == to_4  # hour 3 fails
    asked = ReplyLog(spark, f"{home}/replies").replies().count()
    # Hour 2 comes late: hour 4 is now compared with it.
    assert after(2) == [(2, 1, 2, "changed"), (2, 1, 3, "removed"), (2, 1, 4, "added"), (4, 2, 4, "changed")]
    assert ReplyLog(spark, f"{home}/replies").replies().count() == asked + 2
    assert len(Ledger(spark, f"{home}/changes").folders()) == 3
