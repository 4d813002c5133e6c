"""Graph queries against brute-force Python versions over the same citation lines."""

from __future__ import annotations

from collections import defaultdict

import duckdb
import numpy as np
import pytest

from tessera.operators import graph
from tessera.operators.citation_paths import path_weights
from tessera.plans import citations


def _edges(tables: str):
    rows = duckdb.sql(
        f"""SELECT substr(line, 1, strpos(line, ',') - 1) AS k, substr(line, strpos(line, ',') + 1) AS v
            FROM read_parquet('{tables}/cite_lines.parquet')
            WHERE strpos(line, ',') > 0 AND NOT contains(substr(line, 1, strpos(line, ',') - 1), 'CITING')"""
    ).fetchall()
    return [(int(k), int(v)) for k, v in rows]


@pytest.fixture(scope="module")
def edges(sf001):
    return _edges(sf001)


def test_pagerank_matches_power_iteration(spark, sf001, edges):
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    simple = {(a, b) for a, b in edges if a != b}
    out = defaultdict(int)
    for a, _ in simple:
        out[a] += 1
    n, d = len(nodes), 0.85
    r = np.full(n, 1.0 / n)
    src = np.array([idx[a] for a, _ in simple])
    dst = np.array([idx[b] for _, b in simple])
    w = np.array([1.0 / out[a] for a, _ in simple])
    dangling = np.array([out.get(x, 0) == 0 for x in nodes])
    for _ in range(1000):
        nxt = np.full(n, (1 - d) / n + d * r[dangling].sum() / n)
        np.add.at(nxt, dst, d * r[src] * w)
        if np.abs(nxt - r).max() < 1e-15:
            r = nxt
            break
        r = nxt
    got = {row.node: row.rank for row in citations.citation_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    worst = max(abs(got[x] - r[idx[x]]) / r[idx[x]] for x in nodes)
    assert worst < 1e-4


def test_components_match_union_find(spark, sf001, edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {x: min(ms) for ms in members.values() for x in ms}
    got = {row.node: row.component for row in citations.citation_components(spark, sf001).collect()}
    assert got == want


def test_two_hop_matches_sets(spark, sf001, edges):
    simple = {(a, b) for a, b in edges if a != b}
    into = defaultdict(set)
    for a, b in simple:
        into[b].add(a)
    want = {}
    for v, direct in into.items():
        reach = set(direct)
        for u in direct:
            reach |= into.get(u, set())
        reach.discard(v)
        want[v] = (len(direct), len(reach))
    got = {r.node: (r.n_direct, r.n_two_hop) for r in citations.two_hop_citers(spark, sf001).collect()}
    assert got == want


def test_unfinished_iterations_raise(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(60)], "src bigint, dst bigint")
    with pytest.raises(RuntimeError):
        graph.connected_components(chain, max_iter=2)
    with pytest.raises(RuntimeError):
        graph.pagerank(chain, max_iter=8)
    assert {r.component for r in graph.connected_components(chain).collect()} == {0}


def brute_force_paths(links: set) -> dict:
    """Paths through every link, each path walked on its own."""
    older = {(a, b) for a, b in links if b < a}
    cites = defaultdict(list)
    for a, b in older:
        cites[a].append(b)
    found, cited = defaultdict(int), {b for _, b in older}
    waiting = [[a] for a in cites if a not in cited]
    while waiting:
        path = waiting.pop()
        if path[-1] in cites:
            waiting += [[*path, b] for b in cites[path[-1]]]
        else:
            for link in zip(path, path[1:]):
                found[link] += 1
    return found


def test_path_weights_match_walked_paths(spark):
    rng = np.random.default_rng(5)
    numbers = [(int(a), int(b)) for a, b in rng.integers(0, 25, (70, 2))] + [(3, 3), (40, 39), (40, 39)]
    rows = spark.createDataFrame(numbers, "citing int, cited int")
    got = {(r.citing, r.cited): r.n_paths for r in path_weights(rows).collect()}
    assert got == brute_force_paths(set(numbers))
    assert path_weights(rows.filter("citing < 0")).collect() == []


def test_path_weights_of_all_lines(spark, sf001, edges):
    links = {(a, b) for a, b in edges if b < a}
    into, out = defaultdict(int), defaultdict(int)
    starts, ends = {a for a, _ in links} - {b for _, b in links}, {b for _, b in links} - {a for a, _ in links}
    into.update(dict.fromkeys(starts, 1)), out.update(dict.fromkeys(ends, 1))
    for a, b in sorted(links, reverse=True):
        into[b] += into[a]
    for a, b in sorted(links):
        out[a] += out[b]
    got = citations.citation_path_weights(spark, sf001).collect()
    assert {(r.citing, r.cited): r.n_paths for r in got} == {(a, b): into[a] * out[b] for a, b in links}
    leaving, reaching = (sum(r.n_paths for r in got if r[i] in s) for i, s in ((0, starts), (1, ends)))
    assert leaving == reaching
