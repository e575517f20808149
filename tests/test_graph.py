"""Holder groups checked against a plain union-find over the same links."""

import os
import re

import duckdb
import pytest

from wavereg.operators import graph


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, x):
        self.parent.setdefault(x, x)
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def _groups(uf, nodes):
    comps = {}
    for n in nodes:
        comps.setdefault(uf.find(n), []).append(n)
    out = {}
    for members in comps.values():
        label = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            out[m] = (label, len(members))
    return out


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_holder_link_components_match_union_find(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    rows = duckdb.sql(f"SELECT licensee, licence_id, licence_number FROM read_parquet('{data_dir}/assignments.parquet') "
                      "WHERE licensee IS NOT NULL").fetchall()
    uf = UnionFind()
    first_by = {}
    for name, lid, num in rows:
        uf.find(name)
        for key in (("id", lid), ("num", num)):
            if key[1] is None:
                continue
            if key in first_by:
                uf.union(first_by[key], name)
            else:
                first_by[key] = name
    want = _groups(uf, {r[0] for r in rows})
    got = {r["licensee"]: (r["component"], r["size"]) for r in graph.holder_link_components_job(spark, data_dir).collect()}
    assert got == want


def _key(name):
    return re.sub(r"[ \t\n\x0b\f\r]+", " ", name.upper()).strip(" ")


def _within_one(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_holder_name_clusters_match_brute_force(spark, data_root, dataset):
    data_dir = os.path.join(data_root, dataset)
    names = [r[0] for r in duckdb.sql(f"SELECT DISTINCT licensee FROM read_parquet('{data_dir}/assignments.parquet') "
                                      "WHERE licensee IS NOT NULL").fetchall()]
    keys = {n: _key(n) for n in names}
    uf = UnionFind()
    distinct = sorted(set(keys.values()))
    for k in distinct:
        uf.find(k)
    for i, a in enumerate(distinct):
        for b in distinct[i + 1:]:
            if len(a) >= 8 and len(b) >= 8 and _within_one(a, b):
                uf.union(a, b)
    comps = {}
    for n in names:
        comps.setdefault(uf.find(keys[n]), []).append(n)
    want = {}
    for members in comps.values():
        label = min(members, key=lambda s: s.encode("utf-8"))
        for m in members:
            want[m] = (label, len(members))
    got = {r["licensee"]: (r["cluster"], r["cluster_size"]) for r in graph.holder_name_clusters_job(spark, data_dir).collect()}
    assert got == want


def test_links_that_are_stars_take_no_round(spark, monkeypatch):
    rounds, star = [], graph._large_star
    monkeypatch.setattr(graph, "_large_star", lambda e: rounds.append(1) or star(e))

    def found(edges):
        rounds.clear()
        return {r.node: r.component for r in graph.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert found([(1, 2), (3, 1), (1, 3), (7, 5), (4, 4), (None, 1)]) == {1: 1, 2: 1, 3: 1, 5: 5, 7: 5}
    assert not rounds
    assert found([(n, n + 1) for n in range(20)]) == dict.fromkeys(range(21), 0)
    assert rounds
