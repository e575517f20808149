"""Unusual but valid JSON in replies and records, made up for the test."""

import datetime as dt
import json

from pyspark.sql import functions as F

from wavereg.operators import fetches, quality
from wavereg.plans import exports, history
from wavereg.sources import tables

AT = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _replies(spark, *bodies):
    return spark.createDataFrame([(i, 1, 1, i, 1, AT, 200, body) for i, body in enumerate(bodies, 1)], tables.PAGE_FETCHES_SCHEMA)


def _records(spark, *extras):
    rows = [(i, 1, 1, 1, i, None, "A", None, 1.5, "HILL", "CURRENT", "TRN", False, extra, AT) for i, extra in enumerate(extras)]
    return spark.createDataFrame(rows, tables.ASSIGNMENTS_SCHEMA)


def test_a_body_with_a_repeated_key_is_usable(spark):
    replies = _replies(spark, '{"totalPages": 9, "items": [{"licenceID": 1, "licensee": "A", "licensee": "B"}], "totalPages": 1}')
    assert tuple(fetches.validate_pages(replies).first()) == (1, True, True)
    assert fetches.flatten_items(replies).first().licensee == "B"


def test_an_item_that_is_no_object_hides_no_other_keys(spark):
    replies = _replies(spark, '{"items": [{"a": 1, "b": null}, 7, null, [1], {"a": 2}]}')
    assert sorted(map(tuple, fetches.item_key_inventory(replies).collect())) == [(1, "a", 2, 0), (1, "b", 1, 1)]


def test_conflicting_totals_count_usable_replies_only(spark):
    usable = ['{"totalPages": 2, "items": []}', '{"totalPages": "3", "items": []}', '{"totalPages": 3, "items": [1]}']
    others = ['{"totalPages": 9}', '{"items": []}', '{"totalPages": true, "items": []}', '{"totalPages": 8, "items": []} <html>', "null", "", None]
    found = fetches.total_pages_conflicts(_replies(spark, *usable, *others))
    assert [tuple(r) for r in found.collect()] == [(1, 1, 2, 3, 3)]
    assert fetches.total_pages_conflicts(_replies(spark, *usable[1:], *others)).isEmpty()


def test_conflicting_totals_are_found_without_parsing_bodies_in_a_filter(spark):
    plan = fetches.total_pages_conflicts(_replies(spark, "{}"))._jdf.queryExecution().optimizedPlan().toString()
    assert "parseJson" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "parseJson" in line]


def test_unusable_replies_give_no_items(spark):
    bodies = ['{"items": [{"licenceID": 5}, null, 7]}', '{"items": []}', '{"items": [1]} <html>', '{"items": 3}', '[{"items": [1]}]', "null", "", None]
    replies = _replies(spark, *bodies)
    failed = replies.limit(1).withColumn("http_status", F.lit(500)).unionByName(replies.limit(1).withColumn("http_status", F.lit(None).cast("int")))
    found = fetches.flatten_items(replies.unionByName(failed)).collect()
    assert sorted((r.fetch_id, r.pos, r.licence_id) for r in found) == [(1, 0, 5), (1, 1, None), (1, 2, None)]


def test_other_fields_of_an_item_are_kept_as_served(spark):
    items = '[{"licenceID": 1, "b": null, "a": 1e5}, {"licenceID": 2}, {}, 7, null, {"a": {}}]'
    found = history.landed_records(_replies(spark, '{"items": ' + items + '}')).orderBy("pos")
    assert [r.extra for r in found.collect()] == ['{"a":100000,"b":null}', None, None, None, None, '{"a":{}}']


def test_landing_items_parses_each_body_once(spark, capsys):
    history.landed_records(_replies(spark, "{}")).explain("codegen")
    generated = [line for line in capsys.readouterr().out.splitlines() if line.startswith("/*")]
    assert sum("VariantExpressionEvalUtils.parseJson(" in line for line in generated) == 1


def test_a_repeated_extra_key_counts_its_row_once(spark):
    found = quality.extra_field_inventory(_records(spark, '{"a": 1, "a": {"b": 2}}', '{"a": 1}', None)).collect()
    assert {r.key: (r.rows_with_key, r.nested) for r in found} == {"a": (2, 1), None: (1, 0)}


def test_only_numeric_coordinates_are_in_a_grid_cell(spark):
    runs = spark.createDataFrame([(1, AT, AT, AT, "schedule", 1000, "CURRENT", "TRN")], tables.FETCH_RUNS_SCHEMA)
    records = _records(spark, '{"gridRef": {"lat": -41.25, "lon": 174}}', '{"gridRef": {"lat": "-41.25", "lon": "174"}}')
    assert quality.grid_cell_density(records, runs).agg(F.sum("licences")).first()[0] == 1


def test_a_record_is_one_line_of_json(spark, tmp_path):
    extra = '{\n "gridRef": {\n  "lat": 1.50},\r\n "note": "two\\nlines", "note": "last"}'
    exports.export_json_lines(history.silver_json(_records(spark, extra, None)), str(tmp_path / "json"))
    lines = [json.loads(r.value) for r in spark.read.text(str(tmp_path / "json")).collect()]
    assert len(lines) == 2
    (full,) = [r for r in lines if "note" in r]
    assert full["note"] == "last" and full["gridRef"] == {"lat": 1.5} and full["licenceNumber"] is None


def test_a_record_without_other_fields_has_its_named_keys(spark):
    values = [r.value for r in history.silver_json(_records(spark, None, "", "{}", "7", "[1]", '{"a": ', '{"a": null}')).collect()]
    assert [list(json.loads(v)) == history.ITEM_JSON_KEYS for v in values] == [True] * 6 + [False]
    assert values[6] == values[0].replace('"licenceID":0,', '"licenceID":6,')[:-1] + ',"a":null}'


def test_writing_a_record_parses_its_other_fields_once(spark, capsys):
    history.silver_json(_records(spark, None)).explain("codegen")
    generated = [line for line in capsys.readouterr().out.splitlines() if line.startswith("/*")]
    assert sum("VariantExpressionEvalUtils.parseJson(" in line for line in generated) == 1
