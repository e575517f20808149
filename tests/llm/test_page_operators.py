"""Url rules, archives and vector search against plain versions."""

import hashlib
import io
import os

import duckdb
import numpy as np
import pytest

from wavereg.llm import url_rules, vector_search, warc
from wavereg.session import work_dir

#: Pages are made up for these tests.
URLS = ["http://a.example.org/es/1", "https://EXAMPLE.org/en/12?x=/es/", "http://example.org/en/2#top", "http://org/", "http://org",
        "http://notexample.org/es/", "x.com/fr/", None, "", "http://b.com/fr/x", "http://b.com/de/", "http://é.com/de", "http://c.net/", "http://c.net/"]
RULES = [*url_rules.PAGE_RULES, ("example.org/es/1", "allow"), ("a.example.org/", "block")]


def test_longest_rule_decides(spark):
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(URLS)], "page_id long, url string, rule string")
    out = {r.page_id: r for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, RULES)).collect()}
    assert len(out) == len(URLS)
    for i, url in enumerate(URLS):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        rest = rest.split("#")[0].split("?")[0]
        host, path = rest.split("/")[0].lower(), rest[len(rest.split("/")[0]):]
        fits = [(len(r), r, v) for r, v in RULES for h, p in [(r.split("/")[0], r[r.index("/"):])]
                if f".{host}".endswith(f".{h}") and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (out[i].host, out[i].path, out[i].rule, out[i].verdict) == (host, path, rule, verdict)
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, RULES)).count() == 0


def test_stored_pages_match_reference_sql(spark, sf_dir):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW pages AS SELECT * FROM read_parquet('{sf_dir}/pages.parquet')")
    assert sorted(map(tuple, url_rules.judged_pages(spark, sf_dir).collect())) == sorted(con.sql(url_rules.JUDGED_PAGES_SQL).fetchall())


def test_archives_give_back_every_page(spark):
    html = [None, "", "<p>é</p>", "x" * 2000, "x" * 2000, "y" * 999, "y" * 999, "x" * 2000]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a/{i}", h, 0) for i, h in enumerate(html)],
                                  "page_id long, url string, html string, kind int")
    files = warc.write_archives(warc.with_revisits(pages), work_dir(spark, "warc"))
    out = {r.page_id: r for r in warc.read_archives(files).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        refers = 7 if i in (3, 4) else None
        assert (out[i].kind, out[i].refers_to, out[i].payload_bytes) == ("revisit" if refers else "response", refers, len(data))
        assert out[i].payload_digest == hashlib.sha1(data).hexdigest() and (refers or bytes(out[i].payload) == data)
    assert warc.read_archives(warc.write_archives(warc.with_revisits(pages.limit(0)), work_dir(spark, "warc"))).count() == 0


@pytest.mark.parametrize("packed", [True, False])
def test_reader_goes_on_after_damage(packed):
    # The bytes are damaged on purpose.
    import gzip
    records = [warc.record_bytes(i, "http://a", p, hashlib.sha1(p).hexdigest(), None) for i, p in enumerate(os.urandom(3000) for _ in range(5))]
    parts = [gzip.compress(r) if packed else r for r in records]
    bad = bytearray(parts[2])
    bad[len(bad) // 2] ^= 255
    data = b"".join([parts[0], parts[1], bytes(bad), parts[3], parts[4][:-900]])
    rows = list(warc.read_records(io.BytesIO(data)))
    assert [r["page_id"] for r in rows if r["kind"] == "response"] == [0, 1, 3]
    gaps = [(r["offset"], r["length"]) for r in rows if r["kind"] == "gap"]
    first = len(parts[0]) + len(parts[1])
    assert gaps == [(first, len(bad)), (first + len(bad) + len(parts[3]), len(parts[4]) - 900)]


def test_top_k_equals_all_scores(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS_PER_CELL", 70)
    monkeypatch.setattr(vector_search, "QUERIES_PER_CELL", 3)
    rng = np.random.default_rng(4)
    x = [v.tolist() for v in rng.normal(0, 0.1, (300, 8)).astype(np.float32)]
    x[3] = x[4] = x[5] = x[6]
    x[7], x[8], x[9], x[10] = None, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8
    x[50] = [1.0, 2.0]
    vectors = vector_search.integer_vectors(spark.createDataFrame(list(enumerate(x)), "vec_id long, embedding array<float>"))
    out = vector_search.top_k(vectors, vectors.filter("vec_id % 50 = 0")).collect()
    whole = {i: np.floor(np.array(v, np.float64) * 256) for i, v in enumerate(x) if i not in (7, 8, 9, 10)}
    expected = set()
    for q in (0, 100, 150, 200, 250):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == 8)
        expected |= {(q, n, i, -s) for n, (s, i) in enumerate(scores[:5], 1)}
    assert set(map(tuple, out)) == expected
    assert vector_search.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_a_rule_without_path_fits_all_paths(spark):
    rules = url_rules.rule_table(spark, [("org", "block"), ("example.org/es/", "allow")])
    pages = spark.createDataFrame([(1, "http://org/x"), (2, "http://a.org/"), (3, "http://example.org/es/1"), (4, "http://example.org/e")], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {1: ("org", "block"), 2: ("org", "block"), 3: ("example.org/es/", "allow"), 4: ("org", "block")}


def test_empty_vectors_take_no_part(spark):
    rows = spark.createDataFrame([(0, []), (1, [1.0]), (2, [0.5]), (50, [])], "vec_id long, embedding array<float>")
    vectors = vector_search.integer_vectors(rows)
    found = vector_search.top_k(vectors, vectors).select("query_id", "vec_id").collect()
    assert sorted(map(tuple, found)) == [(1, 2), (2, 1)]
