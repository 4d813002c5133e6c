"""Cores, communities and reach of patents against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from comparison import duck_rows
from tessera.operators.citation_reach import citation_reach
from tessera.plans import citations, citations_sql

SCHEMA = "citing int, cited int"


def neighbours(pairs) -> dict[int, set]:
    near = {n: set() for pair in pairs for n in pair}
    for a, b in pairs:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    return near


def peeled(pairs) -> dict[int, int]:
    near, cores, k = neighbours(pairs), {}, 0
    while near:
        weak = [n for n, others in near.items() if len(others) <= k]
        if not weak:
            k += 1
        for n in weak:
            cores[n] = k
            for other in near.pop(n):
                near[other].discard(n)
    return cores


def builders(pairs) -> dict[int, int]:
    citers = defaultdict(set)
    for a, b in pairs:
        if a != b:
            citers[b].add(a)
    found = {}
    for start in citers:
        seen, stack = {start}, [start]
        while stack:
            new = citers.get(stack.pop(), set()) - seen
            seen |= new
            stack += new
        found[start] = len(seen) - 1
    return found


def modularity(near, community) -> float:
    ends = sum(map(len, near.values()))
    inside = sum(community[a] == community[b] for a, others in near.items() for b in others)
    total = Counter()
    for n, others in near.items():
        total[community[n]] += len(others)
    return inside / ends - sum((t / ends) ** 2 for t in total.values())


def louvain(near) -> dict[int, int]:
    """Communities when nodes are visited one after the other in ascending order."""
    ends = sum(map(len, near.values()))
    weights = {n: dict.fromkeys(others, 1) for n, others in near.items()}
    strength = {n: len(others) for n, others in near.items()}
    member = {n: n for n in near}
    while True:
        home, total, any_moved, moved = {n: n for n in weights}, dict(strength), False, True
        while moved:
            moved = False
            for n in sorted(weights):
                links = Counter()
                for other, w in weights[n].items():
                    if other != n:
                        links[home[other]] += w
                total[home[n]] -= strength[n]
                gain = {c: links[c] - strength[n] * total[c] / ends for c in {*links, home[n]}}
                best = max(gain, key=lambda c: (gain[c], c == home[n], -c))
                if gain[best] > gain[home[n]] + 1e-12:
                    home[n], moved, any_moved = best, True, True
                total[home[n]] += strength[n]
        if not any_moved:
            return member
        member = {n: home[c] for n, c in member.items()}
        merged, sums = defaultdict(Counter), Counter()
        for n, others in weights.items():
            sums[home[n]] += strength[n]
            merged[home[n]].update({})
            for other, w in others.items():
                merged[home[n]][home[other]] += w
        weights, strength = merged, sums


def check_communities(rows, pairs):
    near, community = neighbours(pairs), {r.patent: r.community for r in rows}
    assert len(rows) == len(community) and set(community) == set(near)
    groups = defaultdict(set)
    for n, c in community.items():
        groups[c].add(n)
    for c, group in groups.items():
        seen, stack = {c}, [c]
        while stack:
            new = (near[stack.pop()] & group) - seen
            seen |= new
            stack += new
        assert c == min(group) and seen == group
    if any(near.values()):
        assert modularity(near, community) >= 0.95 * modularity(near, louvain(near))


@pytest.fixture(scope="module")
def cited(sf001):
    return duck_rows(sf001, citations_sql.CITATION_NUMBERS_SQL)


def test_cores_of_the_citation_table(spark, sf001, cited):
    found = citations.citation_k_cores(spark, sf001)
    assert found.dtypes == [("patent", "int"), ("core", "bigint")]
    assert sorted(map(tuple, found.collect())) == sorted(peeled(cited).items())


def test_communities_of_the_citation_table(spark, sf001, cited):
    found = citations.citation_communities(spark, sf001)
    assert found.dtypes == [("patent", "int"), ("community", "int")]
    check_communities(found.collect(), cited)


def test_reach_of_the_citation_table(spark, sf001, cited):
    found = citations.citation_reach(spark, sf001)
    assert found.dtypes == [("patent", "int"), ("est_reach", "double")]
    rows, exact = found.collect(), builders(cited)
    assert sorted(r.patent for r in rows) == sorted(exact)
    assert all(abs(r.est_reach - exact[r.patent]) <= 0.15 * exact[r.patent] for r in rows)


def random_pairs() -> list[tuple[int, int]]:
    """Made-up links with circles, repeats, self-citations and patents below zero."""
    rng = random.Random(5)
    dense = [(rng.randint(-5, 12), rng.randint(-5, 12)) for _ in range(60)]
    chain = [(n + 1, n) for n in range(20, 32)]
    return [*dense, *chain, (20, 3), (50, 51), (51, 50), (52, 51), (60, 60), *dense[:5]]
