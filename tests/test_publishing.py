"""Publishing jobs: refresh, landing, exports, table replacement, history."""

import datetime as dt
import json
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from oracle import compare, duckdb_rows, normalise
from wavereg.plans import exports, history, refresh
from wavereg.streaming import jobs as streaming
from wavereg.sources import tables

UTC = dt.timezone.utc

CASES = [
    (refresh.refresh_run_outputs_job, refresh.REFRESH_RUN_OUTPUTS_SQL),
    (history.export_silver_csv_job, history.EXPORT_SILVER_CSV_SQL),
    (history.export_silver_json_job, history.EXPORT_SILVER_JSON_SQL),
    (history.load_licences_table_job, history.LOAD_LICENCES_TABLE_SQL),
    (history.snapshot_history_job, history.SNAPSHOT_HISTORY_SQL),
    (history.refresh_after_stop_job, history.REFRESH_AFTER_STOP_SQL),
    (streaming.stream_fetch_monitor_job, streaming.STREAM_FETCH_MONITOR_SQL),
    (streaming.stream_holder_counts_job, streaming.STREAM_HOLDER_COUNTS_SQL),
    (streaming.stream_land_pages_job, streaming.STREAM_LAND_PAGES_SQL),
    (streaming.stream_snapshot_refresh_job, streaming.STREAM_SNAPSHOT_REFRESH_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_publishing_matches_reference_sql(spark, data_root, dataset, job, sql):
    data_dir = os.path.join(data_root, dataset)
    problem = compare(job(spark, data_dir), data_dir, sql)
    assert problem is None, problem


def test_landed_bronze_keeps_every_item_field(spark, sf_dir):
    got = refresh.land_run_pages_job(spark, sf_dir).collect()
    _, want = duckdb_rows(sf_dir, refresh.LAND_RUN_PAGES_KEYS_SQL)
    assert normalise([r[:5] for r in got]) == normalise([r[:5] for r in want])
    by_key = {tuple(r[:4]): json.loads(r[5]) for r in got}
    for r in want:
        assert by_key[tuple(r[:4])] == json.loads(r[5])


def _replies(spark, bodies, run_id=1, feed_id=7, status=200):
    base = dt.datetime(2026, 6, 1, tzinfo=UTC)
    rows = [(100 + i, run_id, feed_id, page, 1, base + dt.timedelta(seconds=i), status, body)
            for i, (page, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, tables.PAGE_FETCHES_SCHEMA)


# Made-up register pages for the test: nulls, '', quotes, a repeat across
# pages, case variants of MOBILE and a field outside the nine.
EDGE_PAGES = [
    (1, '{"totalPages": 3, "items": ['
        '{"licenceID": 9, "licenceNumber": 509, "licensee": "ALPHA LTD", "channel": "007", "frequency": 100.10,'
        ' "location": "HILL", "status": "CURRENT", "txrx": "TRN", "suppressed": false, "extra": {"a": 1}},'
        '{"licenceID": 8, "licensee": "ALPHA LTD", "location": "MOBILE"},'
        '{"licenceID": 7, "licensee": "ALPHA", "location": "Mobile"}]}'),
    (2, '{"totalPages": 3, "items": ['
        '{"licenceID": 7, "licensee": "ALPHA", "location": "Mobile"},'
        '{"licenceID": 6, "licensee": "BETA \\"B\\", INC", "location": "PORT", "suppressed": true},'
        '{"licenceID": 5, "licensee": null, "location": "PORT"}]}'),
    (3, '{"totalPages": 3, "items": ['
        '{"licenceID": 4, "licensee": "", "location": "PORT"},'
        '{"licenceID": 3, "licensee": "GAMMA", "location": ""},'
        '{"licenceID": 2, "licensee": "GAMMA"}]}'),
]


def _meta(spark):
    base = dt.datetime(2026, 6, 1, tzinfo=UTC)
    runs = spark.createDataFrame([(1, base, base, base + dt.timedelta(minutes=5), "schedule", 1000,
                                   "CURRENT", "TRN")], tables.FETCH_RUNS_SCHEMA)
    feeds = spark.createDataFrame([(7, "D1", "district=D1", base)], tables.FEEDS_SCHEMA)
    return runs, feeds


def test_edge_pages_through_the_whole_refresh(spark):
    runs, feeds = _meta(spark)
    out = tempfile.mkdtemp(prefix="refresh-edge-")
    summary = refresh.refresh(_replies(spark, EDGE_PAGES), runs, feeds, out, table_name="edge_licences")
    (row,) = summary.collect()
    assert (row["totalLicenses"], row["activeAssignments"], row["uniqueHolders"]) == (9, 9, 6)
    assert row["lastUpdateUTC"] == "2026-06-01T00:05:00+00:00"

    from pyspark.sql import types as T
    from wavereg.plans import exports
    schema = T.StructType([T.StructField("licensee", T.StringType()), T.StructField("assignment_count", T.StringType())])
    board = exports.read_csv_text(spark, f"{out}/leaderboard/run_id=1", schema).collect()
    assert [(r[0], r[1]) for r in board] == [("ALPHA", "2"), (None, "2"), ("ALPHA LTD", "1"), ('BETA "B", INC', "1")]

    objs = [json.loads(line) for f in os.listdir(f"{out}/silver_json/run_id=1") if f.endswith(".txt")
            for line in open(f"{out}/silver_json/run_id=1/{f}")]
    assert any(o.get("extra") == {"a": 1} for o in objs)
    assert any(o.get("frequency") == 100.1 for o in objs)

    csv = spark.read.option("header", True).option("escape", '"').option("multiLine", True) \
        .csv(f"{out}/silver_csv/run_id=1")
    assert "extra" not in csv.columns and csv.count() == 9
    assert spark.table("edge_licences").count() == 9


def test_complete_run_without_items_is_published_with_zero_totals(spark):
    runs, feeds = _meta(spark)
    empty = _replies(spark, [(1, '{"totalPages": 1, "items": []}')])
    out = tempfile.mkdtemp(prefix="refresh-empty-")
    (row,) = refresh.refresh(empty, runs, feeds, out, table_name="empty_licences").collect()
    assert tuple(row) == (1, 0, 0, 0, "2026-06-01T00:05:00+00:00")
    assert spark.table("empty_licences").count() == 0


def test_older_run_published_late_leaves_the_table(spark):
    base = dt.datetime(2026, 6, 1, tzinfo=UTC)
    times = [base, base + dt.timedelta(hours=1)]
    runs = spark.createDataFrame([(i + 1, t, t, t, "schedule", 1000, "CURRENT", "TRN") for i, t in enumerate(times)],
                                 tables.FETCH_RUNS_SCHEMA)
    _, feeds = _meta(spark)
    older, newer = (_replies(spark, [(1, '{"items": [{"licenceID": %d}]}' % i)], run_id=i) for i in (1, 2))
    out = tempfile.mkdtemp(prefix="refresh-late-")
    for replies in (newer, older):
        refresh.refresh(replies, runs, feeds, out, table_name="late_licences")
    assert [r.licenceId for r in spark.table("late_licences").collect()] == ["2"]


def test_landing_without_a_complete_pair_gives_no_rows(spark, tmp_path):
    replies = _replies(spark, EDGE_PAGES[:2])
    assert history.land_with_checkpoint(replies, str(tmp_path)).count() == 0
    assert history.land_with_checkpoint(_replies(spark, EDGE_PAGES), str(tmp_path)).count() == 3
    assert history.land_with_checkpoint(replies, str(tmp_path)).count() == 0


def test_landing_again_returns_what_the_manifest_holds(spark, tmp_path):
    replies = _replies(spark, EDGE_PAGES)
    history.land_with_checkpoint(replies, str(tmp_path))
    manifest = spark.read.parquet(f"{tmp_path}/manifest").cache()
    assert manifest.count() == 3
    manifest.write.mode("append").partitionBy("run_id").parquet(f"{tmp_path}/manifest")
    assert history.land_with_checkpoint(replies, str(tmp_path)).count() == 6


def test_stream_of_runs_writes_all_outputs(spark, small_dir, tmp_path):
    runs, assignments = (tables.load(spark, small_dir, n) for n in ("fetch_runs", "assignments"))
    newest = runs.filter("completed_at is not null").join(assignments, "run_id", "left_semi") \
        .orderBy(F.desc("scheduled_at")).first().run_id
    source, out = str(tmp_path / "runs"), str(tmp_path / "out")
    # The older runs arrive after the newest one.
    for part in (F.col("run_id") == newest, F.col("run_id").isin(newest - 1, newest - 2, newest - 3)):
        runs.filter(part).coalesce(1).write.mode("append").parquet(source)
        stream = streaming.table_stream(spark, source, "fetch_runs")
        got = {r.run_id: r for r in streaming.snapshot_refresh_stream(spark, stream, assignments, out, "stream_licences").collect()}
    assert len(got) > 1 and [i for i, r in got.items() if r.is_current] == [newest]
    summary = {r.runId: (r.totalLicenses, r.uniqueHolders) for r in spark.read.json(f"{out}/summary").collect()}
    assert summary == {i: (r.records, r.holders) for i, r in got.items()}
    for name in ("silver_json", "silver_csv", "leaderboard"):
        assert {f"run_id={i}" for i in got} == {f for f in os.listdir(f"{out}/{name}") if f.startswith("run_id=")}
    assert spark.table("stream_licences").count() == got[newest].records


def test_published_texts_are_made_after_sorting(spark, small_dir, tmp_path, monkeypatch):
    plans, export = [], exports.export_csv

    def planned(df, path, *args):
        if path.endswith("silver_csv"):
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        export(df, path, *args)
    monkeypatch.setattr(exports, "export_csv", planned)
    runs, assignments = (tables.load(spark, small_dir, n) for n in ("fetch_runs", "assignments"))
    runs.filter("completed_at is not null").coalesce(1).write.parquet(str(tmp_path / "runs"))
    stream = streaming.table_stream(spark, str(tmp_path / "runs"), "fetch_runs")
    streaming.snapshot_refresh_stream(spark, stream, assignments, str(tmp_path / "out"), "sorted_licences")
    (plan,) = plans
    before, after = plan.split("Sort [", 1)
    assert "regexp_replace" in before and "regexp_replace" not in after


def test_missing_page_publishes_nothing(spark):
    runs, feeds = _meta(spark)
    out = tempfile.mkdtemp(prefix="refresh-missing-")
    two_of_three = _replies(spark, EDGE_PAGES[:2])
    with pytest.raises(refresh.IncompleteRunError):
        refresh.refresh(two_of_three, runs, feeds, out, run_id=1)
    assert not os.path.exists(f"{out}/bronze")
    assert refresh.refresh(two_of_three, runs, feeds, out).count() == 0


@pytest.mark.parametrize("body", ["", '{"message": "x"}', "null", '{"totalPages": 3, "items": [{"licenceID": 1'])
def test_bad_third_page_blocks_publication(spark, body):
    runs, feeds = _meta(spark)
    pages = _replies(spark, EDGE_PAGES[:2] + [(3, body)])
    with pytest.raises(refresh.IncompleteRunError):
        refresh.refresh(pages, runs, feeds, tempfile.mkdtemp(prefix="refresh-bad-"), run_id=1)


def test_csv_export_round_trips_awkward_text(spark):
    # Made-up holder names for the test: commas, quotes, tabs, line breaks, spaces.
    names = ['A, B', 'say "hi"', "tab\there", "line\nbreak", "  padded  ", "", None]
    df = spark.createDataFrame([(n,) for n in names], "licensee string")
    out = tempfile.mkdtemp(prefix="csv-")
    from wavereg.plans import exports
    exports.export_csv(df, out)
    back = exports.read_csv_text(spark, out, df.schema).collect()
    assert sorted(str(r[0]) for r in back) == sorted(str(n if n != "" else None) for n in names)


def test_history_ignores_an_older_landing_delivered_late(spark, sf_dir):
    a = tables.assignments(spark, sf_dir)
    path = tempfile.mkdtemp(prefix="hist-") + "/h"
    runs = duckdb.sql(f"SELECT run_id FROM read_parquet('{sf_dir}/assignments.parquet') "
                      "GROUP BY run_id HAVING count(DISTINCT landed_at) > 1").fetchall()
    run = runs[0][0]
    rows = a.filter(F.col("run_id") == run)
    times = sorted(r[0] for r in rows.select("landed_at").distinct().collect())
    assert history.deliver(path, rows.filter(F.col("landed_at") == times[-1])) == [run]
    assert history.deliver(path, rows.filter(F.col("landed_at") == times[0])) == []
    assert history.deliver(path, rows.filter(F.col("landed_at") == times[-1])) == []
    stored = spark.read.parquet(path)
    assert stored.select("landed_at").distinct().collect()[0][0] == times[-1]


def _part_lines(path):
    out = []
    for name in sorted(os.listdir(path)):
        if name.startswith("part-"):
            with open(os.path.join(path, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def test_leaderboard_csv_is_written_in_rank_order_with_a_header(spark, tmp_path):
    from wavereg.operators import holders
    top = spark.createDataFrame([("B, LTD", 5), (None, 9), ('A "X"', 9), ("C", 1)],
                                "licensee string, assignment_count long")
    path = str(tmp_path / "board")
    holders.export_top_holders(top, path)
    assert _part_lines(path) == ['"licensee","assignment_count"', '"A ""X""","9"', '"","9"',
                                 '"B, LTD","5"', '"C","1"']


def test_summary_json_has_one_object_per_run_with_iso_time(spark, tmp_path):
    from wavereg.operators import holders
    at = dt.datetime(2026, 6, 1, 5, 6, 7, tzinfo=UTC)
    summary = spark.createDataFrame([(1, 10, 10, 3, at), (2, 0, 0, 0, None)],
                                    "run_id long, totalLicenses long, activeAssignments long, "
                                    "uniqueHolders long, lastUpdateUTC timestamp")
    path = str(tmp_path / "summary")
    holders.export_snapshot_summary(summary, path)
    objs = sorted((json.loads(x) for x in _part_lines(path)), key=lambda o: o["run_id"])
    assert objs == [
        {"run_id": 1, "totalLicenses": 10, "activeAssignments": 10, "uniqueHolders": 3,
         "lastUpdateUTC": "2026-06-01T05:06:07+00:00"},
        {"run_id": 2, "totalLicenses": 0, "activeAssignments": 0, "uniqueHolders": 0,
         "lastUpdateUTC": None},
    ]
