"""Checks for queries whose result is not fixed by a single SQL statement:
brute-force replays, stated error bounds and round trips."""

import datetime as dt
import json
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from wavereg.operators import approx, fetches, paging, versions
from wavereg.operators import records as R
from wavereg.sources import tables
from wavereg.streaming import jobs as streaming

UTC = dt.timezone.utc


def _acceptable(status, body):
    if status != 200 or body is None:
        return False
    try:
        v = json.loads(body)
    except ValueError:
        return False
    return v is not None and v is not False


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_fetch_outcomes_match_step_by_step_replay(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    rows = duckdb.sql(f"SELECT run_id, feed_id, page, requested_at, fetch_id, http_status, body "
                      f"FROM read_parquet('{data_dir}/page_fetches.parquet')").fetchall()
    pages = {}
    for r in sorted(rows, key=lambda r: (r[3], r[4])):
        pages.setdefault(r[:3], []).append(r)
    expected = set()
    for key, replies in pages.items():
        used = rl = wait = 0
        outcome = "open"
        for r in replies:
            if r[5] == 429:
                rl += 1
                wait += 4
                continue
            if _acceptable(r[5], r[6]):
                outcome = "accepted"
                break
            used += 1
            wait += 5
            if used >= 3:
                outcome = "failed"
                break
        expected.add((*key, outcome, used, rl, wait))
    got = {tuple(r) for r in fetches.fetch_outcomes_job(spark, data_dir).collect()}
    assert got == expected


def _exact_counts(data_dir):
    return duckdb.sql(f"""
        WITH latest AS (SELECT run_id, max(landed_at) l FROM read_parquet('{data_dir}/assignments.parquet') GROUP BY 1),
        pub AS (SELECT latest.* FROM latest JOIN read_parquet('{data_dir}/fetch_runs.parquet') r USING (run_id)
                WHERE r.completed_at IS NOT NULL)
        SELECT a.run_id, a.licensee, count(*) FROM read_parquet('{data_dir}/assignments.parquet') a
        JOIN pub ON a.run_id = pub.run_id AND a.landed_at = pub.l GROUP BY 1, 2""").fetchall()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_approximate_queries_stay_within_their_bounds(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    counts = {}
    for run, holder, n in _exact_counts(data_dir):
        counts.setdefault(run, {})[holder] = n

    est = {r["run_id"]: r["holders_estimate"] for r in approx.approx_distinct_holders_job(spark, data_dir).collect()}
    assert set(est) == set(counts)
    for run, per in counts.items():
        assert abs(est[run] - len(per)) <= 0.05 * len(per)

    heavy = {}
    for r in approx.approx_heavy_holders_job(spark, data_dir).collect():
        heavy[(r["run_id"], r["licensee"])] = r["count_estimate"]
    for run, per in counts.items():
        n = sum(per.values())
        for holder, c in per.items():
            if c >= 0.01 * n:
                assert (run, holder) in heavy
            if c < 0.005 * n:
                assert (run, holder) not in heavy
            if (run, holder) in heavy:
                assert abs(heavy[(run, holder)] - c) <= 0.002 * n

    quant = approx.approx_holder_size_quantiles_job(spark, data_dir).collect()
    assert len(quant) == 3 * len(counts)
    for r in quant:
        values = sorted(counts[r["run_id"]].values())
        n = len(values)
        assert r["value"] in values
        lo = sum(1 for v in values if v < r["value"])
        hi = sum(1 for v in values if v <= r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_sample_is_repeatable_and_independent_of_partitioning(spark, sf_dir):
    a = tables.assignments(spark, sf_dir)
    r = tables.fetch_runs(spark, sf_dir)
    recs = R.latest_published_records(a, r)
    n = recs.count()
    s1 = _rows(paging.sample_records(recs, 0.2, 7))
    s2 = _rows(paging.sample_records(recs.repartition(5), 0.2, 7))
    assert s1 == s2
    f = 0.2
    assert abs(len(s1) - f * n) <= 4 * math.sqrt(f * (1 - f) * n)
    s3 = _rows(paging.sample_records(recs, 0.2, 8))
    assert s3 != s1


def test_sample_draws_exact_copies_separately(spark):
    # Made-up rows for the test: one landing key carried by many exact copies.
    t = dt.datetime(2026, 6, 1, tzinfo=UTC)
    rows = [(7, 1, 1, 1, 0, "A", "SITE", t)] * 400
    df = spark.createDataFrame(rows, "licence_id long, run_id long, feed_id long, page int, pos int, "
                                     "licensee string, location string, landed_at timestamp")
    got = paging.sample_records(df, 0.5, 3).count()
    assert 0 < got < 400


def _mk(spark, rows):
    # Made-up register rows: (run, licence, holder, channel, location); one landing per run.
    schema = tables.ASSIGNMENTS_SCHEMA
    data = []
    for run, lic, holder, chan, loc in rows:
        landed = dt.datetime(2026, 6, 1, tzinfo=UTC) + dt.timedelta(hours=run)
        data.append((lic, run, 1, 1, lic, None, holder, chan, 100.0, loc, "CURRENT", "TRN", False, None, landed))
    return spark.createDataFrame(data, schema)


def _runs(spark, ids, incomplete=()):
    base = dt.datetime(2026, 6, 1, tzinfo=UTC)
    data = [(i, base + dt.timedelta(hours=i), base + dt.timedelta(hours=i),
             None if i in incomplete else base + dt.timedelta(hours=i, minutes=5),
             "schedule", 1000, "CURRENT", "TRN") for i in ids]
    return spark.createDataFrame(data, tables.FETCH_RUNS_SCHEMA)


def test_incremental_merges_agree_with_batch_rebuild(spark):
    rows = [
        (1, 10, "A", "001", "X"), (1, 11, "B", None, "Y"), (1, 12, None, "003", "Z"),
        (2, 10, "A", "001", "X"), (2, 11, "B ", None, "Y"), (2, 12, None, "003", "Z"),
        (3, 10, "A", "001", "X"), (3, 12, None, "003", "Z"), (3, 13, "C", "004", ""),
        (4, 10, "A", "001", "X"), (4, 11, "B ", None, "Y"), (4, 13, "C", "004", ""),
        (5, 99, "Q", "000", "Q"),
    ]
    a = _mk(spark, rows)
    r = _runs(spark, [1, 2, 3, 4, 5], incomplete=(5,))
    batch = _rows(versions.licence_versions(a, r))
    cur_batch = _rows(versions.current_licences(a, r))

    v = None
    for run_id, prev in versions.published_run_list(a, r):
        run_rows = versions.attributes_of_run(a, run_id)
        v = versions.merge_run_into_versions(v, run_rows, run_id, prev).cache()
    assert _rows(v.select(*versions.VERSION_COLUMNS)) == batch
    assert _rows(versions.current_state(v)) == cur_batch

    again_v = versions.merge_run_into_versions(v, versions.attributes_of_run(a, 4), 4, 3)
    assert _rows(again_v) == _rows(v)
    assert {x["licence_id"]: x["since_run"] for x in versions.current_state(v).collect()} == {10: 1, 11: 4, 13: 3}


def test_sorted_pages_come_from_the_files_that_hold_them(spark, sf_dir, tmp_path):
    recs = R.run_records(tables.assignments(spark, sf_dir)).repartition(7).cache()
    want = recs.orderBy(*paging.sorted_order()).select("licence_id").collect()
    path = str(tmp_path / "run")
    paging.store_in_order(recs, path, rows_per_file=700)
    found = []
    for page in range(1, len(want) // 2500 + 2):
        rows = paging.stored_page(spark, path, page, 2500)
        assert len(rows.inputFiles()) <= 2500 // 700 + 2 + 4  # each of the 4 tasks may end with a short file
        found += sorted(rows.collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in found] == list(range(1, len(want) + 1))
    assert [r["licence_id"] for r in found] == [r["licence_id"] for r in want]
    late = paging.stored_page(spark, path, len(want) // 500, 500)
    assert late.count() == 500 and len(late.inputFiles()) <= 3
    assert paging.stored_page(spark, path, 10_000, 1000).count() == 0
    paging.store_in_order(recs.limit(0), str(tmp_path / "none"))
    assert paging.stored_page(spark, str(tmp_path / "none"), 1).count() == 0


def test_stream_counts_add_up_over_batches_and_restarts(spark, tmp_path):
    source, out = str(tmp_path / "landings"), str(tmp_path / "out")
    early, late = dt.datetime(2026, 6, 1), dt.datetime(2026, 6, 2)

    def after(*rows):
        table = spark.createDataFrame(rows, "run_id long, landed_at timestamp, licensee string")
        every = table.select(*[F.col(f.name) if f.name in table.columns else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in tables.ASSIGNMENTS_SCHEMA])
        every.coalesce(1).write.mode("append").parquet(source)
        counts = streaming.holder_counts(spark, streaming.table_stream(spark, source, "assignments"), out)
        return {(r.run_id, r.licensee): r.assignment_count for r in counts.collect()}
    assert after((1, late, "A"), (1, late, None), (2, early, "")) == {(1, "A"): 1, (1, None): 1, (2, ""): 1}
    # The older landing of run 1 comes last and doesn't count; run 2 is landed anew.
    assert after((1, late, "A"), (1, early, "B"), (2, late, "C")) == {(1, "A"): 2, (1, None): 1, (2, "C"): 1}


def test_published_runs_exclude_failed_runs(spark, sf_dir):
    a = tables.assignments(spark, sf_dir)
    r = tables.fetch_runs(spark, sf_dir)
    runs = {x["run_id"] for x in R.published_runs(a, r).collect()}
    failed = {x["run_id"] for x in r.filter(F.col("completed_at").isNull()).collect()}
    assert runs and not (runs & failed)


def test_freshness_countdown_cases(spark):
    from wavereg.operators import reports
    base = dt.datetime(2026, 6, 1, 0, 0, 0, tzinfo=UTC)
    cases = {0: (0.0, "00:00"), 1: (0.0, "59:59"), 540: (0.2, "51:00"), 3539: (1.0, "01:01"),
             3600: (1.0, "Updating..."), 9000: (2.5, "Updating...")}
    for secs, (hours, text) in cases.items():
        runs = _runs(spark, [1]).withColumn("completed_at", F.lit(base).cast("timestamp"))
        (row,) = reports.freshness_report(runs, base + dt.timedelta(seconds=secs)).collect()
        assert (row["hours_since"], row["countdown"]) == (hours, text), secs


def test_summary_display_formats(spark, sf_dir):
    from wavereg.operators import reports
    rows = reports.summary_display_job(spark, sf_dir).collect()
    assert rows
    for r in rows:
        assert r["iso_utc"].endswith("+00:00") and len(r["iso_utc"]) == 25
    one = spark.createDataFrame([(dt.datetime(2026, 6, 1, 0, 15, 9, tzinfo=UTC),)], "t timestamp")
    from wavereg.functions import time as TM
    assert one.select(TM.local_time("t", "Pacific/Auckland")).first()[0] == "June 1, 2026 12:15:09 PM"
    big = spark.createDataFrame([(82345,)], "n long")
    assert big.select(TM.format_count("n")).first()[0] == "82,345"


def test_union_of_landed_batches_keeps_repeats_and_batch_only_columns(spark, tmp_path):
    from wavereg.operators import quality
    t1, t2 = dt.datetime(2026, 6, 1, 1, tzinfo=UTC), dt.datetime(2026, 6, 1, 2, tzinfo=UTC)
    rows = [(1, t1, 10, "A"), (1, t1, 10, "A"), (2, t2, 11, None)]
    df = spark.createDataFrame(rows, "run_id long, landed_at timestamp, licence_id long, licensee string")
    folders = quality.land_batches(df, str(tmp_path / "batches"))
    assert len(folders) == 2
    first, second = quality.read_batches(spark, folders)
    wider = second.withColumn("remarks", F.lit("late field"))
    merged = quality.union_landings([first, wider])
    got = sorted((r.run_id, r.licence_id, r.licensee, r.remarks) for r in merged.collect())
    assert got == [(1, 10, "A", None), (1, 10, "A", None), (2, 11, None, "late field")]


def test_holder_share_trend_on_hand_built_runs(spark):
    from wavereg.operators import holders
    h = lambda n: dt.datetime(2026, 6, 1, n, tzinfo=UTC)
    runs = spark.createDataFrame(
        [(1, h(1), h(2)), (2, h(2), h(3)), (3, h(3), h(4)), (4, h(4), None)],
        "run_id long, scheduled_at timestamp, completed_at timestamp")
    rows = ([(1, h(2), "A", "SITE")] * 3 + [(1, h(2), "B", "SITE"), (1, h(2), "", "SITE")]
            + [(1, h(2), "A", "MOBILE")] * 5
            + [(2, h(3), "B", "SITE")] * 3 + [(2, h(3), "A", "SITE")]
            + [(2, h(2), "C", "SITE")] * 9                   # older landing of run 2
            + [(3, h(4), "A", "SITE")] * 2 + [(3, h(4), "B", ""), (3, h(4), "B", None)]
            + [(4, h(5), "C", "SITE")] * 9)                  # run 4 never completed
    a = spark.createDataFrame(rows, "run_id long, landed_at timestamp, licensee string, location string")
    got = {(r.licensee, r.run_id): (r.assignment_count, r.fixed_rows, round(r.share, 9),
                                    None if r.share_change is None else round(r.share_change, 9),
                                    r.largest_change)
           for r in holders.holder_share_trend(a, runs, k=1).collect()}
    assert got == {
        ("A", 1): (3, 5, 0.6, None, False), ("A", 2): (1, 4, 0.25, -0.35, False),
        ("A", 3): (2, 2, 1.0, 0.75, True),
        ("B", 1): (1, 5, 0.2, None, False), ("B", 2): (3, 4, 0.75, 0.55, True),
    }


def test_page_drift_finds_repeats_and_overlapping_boundaries(spark):
    from wavereg.operators import quality
    h = lambda n: dt.datetime(2026, 6, 1, n, tzinfo=UTC)
    runs = spark.createDataFrame([(1, h(1), h(2))], "run_id long, scheduled_at timestamp, completed_at timestamp")
    rows = [
        (1, h(2), 7, 1, 0, 100), (1, h(2), 7, 1, 1, 90), (1, h(2), 7, 1, 2, 80),
        (1, h(2), 7, 2, 0, 80), (1, h(2), 7, 2, 1, 70), (1, h(2), 7, 2, 2, None),   # 80 drifted onto page 2
        (1, h(2), 7, 3, 0, 60), (1, h(2), 7, 3, 1, 60),                            # 60 served twice
        (1, h(2), 8, 1, 0, 50), (1, h(2), 8, 2, 0, 40),                            # a clean feed
    ]
    a = spark.createDataFrame(rows, "run_id long, landed_at timestamp, feed_id long, page int, pos int, licence_id long")
    got = sorted(tuple(r) for r in quality.page_drift_by_run(a, runs).collect())
    assert got == [(1, 7, 1, 3, 3, 0, 80, 80, 1), (1, 7, 3, 2, 1, 1, 60, None, 0)]


def test_version_store_matches_batch_rebuild_and_ignores_replays(spark, tmp_path):
    rows = [
        (1, 10, "A", "001", "X"), (1, 11, "B", None, "Y"),
        (2, 10, "A", "001", "X"), (2, 11, "B ", None, "Y"), (2, 12, None, "003", "Z"),
        (3, 10, "A", "001", "X"), (3, 12, None, "003", "Z"),
        (4, 10, "A", "002", "X"), (4, 11, "B ", None, "Y"), (4, 12, None, "003", "Z"),
    ]
    a = _mk(spark, rows)
    r = _runs(spark, [1, 2, 3, 4])
    store = str(tmp_path / "store")
    order = versions.published_run_list(a, r)
    for run_id, prev in order:
        assert versions.merge_into_version_store(store, versions.attributes_of_run(a, run_id), run_id, prev)
    table = _rows(versions.read_version_store(spark, store, 4))
    assert table == _rows(versions.licence_versions(a, r))
    # Runs that were merged before change nothing, and a gap in the order is refused.
    assert not versions.merge_into_version_store(store, versions.attributes_of_run(a, 1), 1, None)
    assert not versions.merge_into_version_store(store, versions.attributes_of_run(a, 2), 2, 1)
    assert not versions.merge_into_version_store(store, versions.attributes_of_run(a, 4), 4, 3)
    assert _rows(versions.read_version_store(spark, store, 4)) == table


def test_a_merge_needs_the_run_before_and_repeats_an_unfinished_one(spark, tmp_path):
    a = _mk(spark, [(1, 10, "A", "001", "X"), (2, 10, "A", "001", "X"), (3, 10, "B", "001", "X")])
    store = str(tmp_path)
    assert versions.merge_into_version_store(store, versions.attributes_of_run(a, 1), 1, None)
    with pytest.raises(ValueError, match="run 2 must be merged before run 3"):
        versions.merge_into_version_store(store, versions.attributes_of_run(a, 3), 3, 2)
    # A merge that stopped halfway has left files, but no entry.
    a.limit(0).write.parquet(f"{store}/merges/run=2/is_current=true")
    assert versions.merge_into_version_store(store, versions.attributes_of_run(a, 2), 2, 1)
    assert [(r.valid_from_run, r.valid_to_run) for r in versions.read_version_store(spark, store, 2).collect()] == [(1, 2)]


def test_key_tables_cached_in_a_block_are_released(spark):
    from wavereg import session
    keys = spark.range(5).groupBy().count()
    with session.released_key_tables():
        session.bounded_broadcast(keys)
        assert keys.storageLevel.useMemory or keys.storageLevel.useDisk
    assert not (keys.storageLevel.useMemory or keys.storageLevel.useDisk)


def test_broadcast_hint_only_below_the_byte_bound(spark, monkeypatch, capsys):
    from wavereg import session
    monkeypatch.setattr(session, "BROADCAST_BYTE_LIMIT", 1000)
    small = spark.createDataFrame([(i, "ab") for i in range(10)], "k long, v string")
    wide = spark.createDataFrame([(i, "x" * 500) for i in range(10)], "k long, v string")
    for df, hinted in ((small, True), (wide, False)):
        session.bounded_broadcast(df).explain(extended=True)
        plan = capsys.readouterr().out
        assert ("strategy=broadcast" in plan) == hinted
