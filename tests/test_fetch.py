"""The retry policy and the executor-side fetch, with scripted transports."""

import datetime as dt

import pandas as pd
import pytest

from wavereg.functions.text import number_text
from wavereg.functions.time import whole_seconds
from wavereg.sources import register_api as A
from wavereg.sources import tables
from wavereg.sources.replies import parse_replies
from wavereg.sources.reply_log import Service, requests

OK = '{"totalPages": 1, "items": []}'


def _script(*replies):
    queue = list(replies)

    def get(url, headers):
        return queue.pop(0) if queue else (429, "")
    return get


@pytest.mark.parametrize("replies,outcome,waits", [
    ([(200, OK)], "accepted", []),
    ([(429, "{}")] * 4 + [(200, OK)], "accepted", [4, 4, 4, 4]),
    ([(500, "{}"), (None, None), (200, OK)], "accepted", [5, 5]),
    ([(200, '{"totalPages": 1, "items": [{"a"'), (200, "null"), (200, OK)], "accepted", [5, 5]),
    ([(500, ""), (500, ""), (500, "")], "failed", [5, 5, 5]),
])
def test_retry_policy_cases(replies, outcome, waits):
    slept = []
    got = A.fetch_one("u", {}, _script(*replies), A.RetryPolicy(), slept.append)
    assert got["outcome"] == outcome
    assert slept == waits


def test_rate_limits_have_no_bound():
    slept = []
    got = A.fetch_one("u", {}, _script(*[(429, "")] * 150, (200, OK)), A.RetryPolicy(), slept.append)
    assert (got["outcome"], got["used_attempts"], slept) == ("accepted", 0, [4] * 150)


def test_only_whole_json_bodies_are_valid(spark):
    # Bodies made up for the test.
    bodies = {'{"items": []}': True, '{"items": []} <html>': False, "502 Bad Gateway": False, "null": False, "false": False,
              "": False, "3": True, '1, "@end"': False, ' {"a": {"b": 1}} ': True, '{"items": [': False}
    df = spark.createDataFrame([(200, b) for b in bodies], "http_status int, body string")
    assert {r.body: r.is_valid for r in parse_replies(df).collect()} == bodies


@pytest.mark.parametrize("value,text", [(1e27, "1" + "0" * 27), (1e-13, "0.0000000000001"), (-1.5e-5, "-0.000015"), (850.0, "850"),
                                        (463.3, "463.3"), (1.25e7, "12500000"), (123456789.25, "123456789.25"), (None, None), (0.0, "0")])
def test_numbers_are_plain_decimal_text(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert df.select(number_text("x")).first()[0] == text


def test_differences_count_microseconds(spark):
    df = spark.sql("SELECT timestamp'2026-06-01 00:00:00.0009' a, timestamp'2026-06-01 00:00:01' b")
    assert tuple(df.select(whole_seconds("b", "a"), whole_seconds("a", "b")).first()) == (0, -1)


def _feeds(spark):
    base = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(1, "D1", "district=D1", base), (2, "D2", "district=D2", base)],
                                 tables.FEEDS_SCHEMA)


def _scripts(spark, pages):
    rows = [(feed, page, [{"http_status": s, "body": b} for s, b in replies])
            for (feed, page), replies in pages.items()]
    return spark.createDataFrame(rows, "feed_id long, page int, script array<struct<http_status:int, body:string>>")


def test_fetch_plans_pages_from_page_one_and_fetches_them_all(spark):
    # Made-up replies for the test: feed 1 has three pages, feed 2 one page.
    pages = {
        (1, 1): [(200, '{"totalPages": "3", "items": [{"licenceID": 3}]}')],
        (1, 2): [(503, ""), (200, '{"totalPages": 3, "items": [{"licenceID": 2}]}')],
        (1, 3): [(429, ""), (200, '{"items": [{"licenceID": 1}]}')],
        (2, 1): [(200, '{"totalPages": 1, "items": []}')],
    }
    got = A.fetch_register_pages(_feeds(spark), 5, "https://register.example/v1/licences", A.replay_transport,
                                 parallelism=3, sleep=A.no_wait, scripts=_scripts(spark, pages))
    rows = {(r["feed_id"], r["page"]): r for r in got.collect()}
    assert set(rows) == set(pages)
    assert rows[(1, 2)]["used_attempts"] == 1 and rows[(1, 2)]["wait_seconds"] == 5
    assert rows[(1, 3)]["rate_limited"] == 1
    assert rows[(1, 1)]["url"].startswith("https://register.example/v1/licences?page=1&page-size=1000&district=D1")


def test_a_failing_page_fails_the_run(spark):
    pages = {
        (1, 1): [(200, '{"totalPages": 2, "items": []}')],
        (1, 2): [(500, ""), (500, ""), (500, "")],
        (2, 1): [(200, '{"totalPages": 1, "items": []}')],
    }
    with pytest.raises(A.PageFetchError):
        A.fetch_register_pages(_feeds(spark), 5, "https://register.example/v1/licences", A.replay_transport,
                               sleep=A.no_wait, scripts=_scripts(spark, pages))


def test_of_several_runs_only_the_failing_ones_are_left_out(spark):
    # Made-up replies for the test: run 6 loses its second page, run 7 has no page count.
    two, one = '{"totalPages": 2, "items": []}', '{"totalPages": 1, "items": []}'
    pages = {(run, feed, 1): [(200, two if feed == 1 else one)] for run in (5, 6, 7) for feed in (1, 2)}
    pages |= {(run, 1, 2): [(503, ""), (200, two)] for run in (5, 7)}
    pages |= {(6, 1, 2): [(500, "")] * 3 + [(200, two)], (7, 2, 1): [(200, '{"totalPages": 0, "items": []}')]}
    rows = [(*key, [{"http_status": s, "body": b} for s, b in replies]) for key, replies in pages.items()]
    scripts = spark.createDataFrame(rows, "run_id long, feed_id long, page int, script array<struct<http_status:int, body:string>>")
    got = A.fetch_register_pages(_feeds(spark), spark.createDataFrame([(5,), (6,), (7,)], "run_id long"), "https://register.example/v1",
                                 A.replay_transport, sleep=A.no_wait, scripts=scripts)
    assert sorted((r.run_id, r.feed_id, r.page, r.outcome) for r in got.collect()) == [
        (5, 1, 1, "accepted"), (5, 1, 2, "accepted"), (5, 2, 1, "accepted")]


def test_replies_are_handed_on_page_by_page():
    asked = []

    def transport(row):
        asked.append(row.page)
        return lambda url, headers: (200, OK)
    pages = pd.DataFrame({"run_id": 1, "feed_id": 1, "page": [1, 2, 3], "query": "", "url": "u"})
    service = Service("https://register.example/v1", key=lambda: "made up", transport=transport)
    for task in (requests(service), A._fetch_partitions(transport, A.RetryPolicy(), None, None)):
        asked.clear()
        assert [(len(replies), len(asked)) for replies in task(iter([pages]))] == [(1, 1), (1, 2), (1, 3)]


@pytest.mark.parametrize("total", ["0", "-1", "2.5", '"abc"', "true"])
def test_invalid_page_counts_fail_the_run(spark, total):
    pages = {(1, 1): [(200, '{"totalPages": %s, "items": []}' % total)],
             (2, 1): [(200, '{"totalPages": 1, "items": []}')]}
    with pytest.raises(A.PageFetchError):
        A.fetch_register_pages(_feeds(spark), 5, "https://register.example/v1/licences", A.replay_transport,
                               sleep=A.no_wait, scripts=_scripts(spark, pages))


def test_missing_key_fails_before_any_request(spark, monkeypatch):
    monkeypatch.delenv("WAVEREG_TEST_KEY", raising=False)
    pages = {(1, 1): [(200, OK)], (2, 1): [(200, OK)]}
    with pytest.raises(Exception, match="WAVEREG_TEST_KEY"):
        A.fetch_register_pages(_feeds(spark), 5, "https://register.example/v1/licences", A.replay_transport,
                               sleep=A.no_wait, key_env="WAVEREG_TEST_KEY", scripts=_scripts(spark, pages))


def test_replay_of_the_reply_log(spark, data_root):
    import os
    from wavereg.plans import refresh
    got = refresh.fetch_register_pages_job(spark, os.path.join(data_root, "sf0.1")).collect()
    assert got and all(r["outcome"] == "accepted" for r in got)
    assert {r["feed_id"] for r in got} == {r[0] for r in tables.feeds(spark, os.path.join(data_root, "sf0.1"))
                                           .select("feed_id").collect()}


def test_replay_covers_every_complete_run(spark, small_dir):
    from wavereg.plans import refresh
    pf, feeds = (tables.load(spark, small_dir, n) for n in ("page_fetches", "feeds"))
    _, chosen, status = refresh.page_selection(pf)
    runs = refresh.complete_runs(status, feeds)
    pages = chosen.join(runs, "run_id", "left_semi").select("run_id", "feed_id", "page").collect()
    got = refresh.fetch_register_pages_job(spark, small_dir).select("run_id", "feed_id", "page").collect()
    assert len({r.run_id for r in pages}) > 1 and sorted(got) == sorted(pages)


def _replies(spark, rows):
    at = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)
    data = [(i, run, feed, page, 1, at + dt.timedelta(seconds=i), 200, body)
            for i, (run, feed, page, body) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, tables.PAGE_FETCHES_SCHEMA)


def test_checked_page_plan_lists_pages_of_valid_counts(spark):
    from wavereg.operators import fetches
    pf = _replies(spark, [(1, 1, 1, '{"totalPages": "3", "items": []}'),
                          (1, 2, 1, '{"items": []}'),
                          (1, 3, 1, 'null')])
    got = sorted(tuple(r) for r in fetches.checked_page_plan(pf).collect())
    assert got == [(1, 1, 1), (1, 1, 2), (1, 1, 3), (1, 2, 1)]


@pytest.mark.parametrize("total", ["0", "-2", "1.5", '"3a"', "true"])
def test_checked_page_plan_fails_on_an_invalid_count(spark, total):
    from wavereg.operators import fetches
    pf = _replies(spark, [(1, 1, 1, '{"totalPages": 2, "items": []}'),
                          (1, 2, 1, '{"totalPages": %s, "items": []}' % total)])
    with pytest.raises(Exception, match="invalid page count for run 1 feed 2"):
        fetches.checked_page_plan(pf).collect()
