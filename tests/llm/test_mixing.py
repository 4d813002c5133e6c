"""Source mixes: targets against step-by-step sharing, and what each source gives."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tessera.llm.mixing import mix_sources, repeat_documents


def expected_targets(sizes: dict, weights: dict) -> dict:
    """Shares all words by weight; what exceeds three times a source's size is shared again."""
    targets, capped = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in capped)
        total = sum(weights[s] for s in sizes if s not in capped)
        targets = {s: 3 * sizes[s] if s in capped else left * weights[s] / total for s in sizes}
        above = {s for s in sizes if targets[s] > 3 * sizes[s] and s not in capped}
        if not above:
            return targets
        capped |= above


def test_mix_of_odd_documents(odd_docs, odd_rows):
    sizes = defaultdict(int)
    for _, text, source in odd_rows:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets = expected_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)})
    found = mix_sources(odd_docs).collect()
    assert len(found) == len(odd_rows)
    taken = defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        assert 0 <= r.taken <= 3 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 1 for s in sizes)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mix_sources(odd_docs.repartition(3)).collect()), key=str)


def test_small_sources_stop_at_three_epochs(spark):
    rows = [(i, "w " * 10, "a" if i < 90 else "b" if i < 97 else "c") for i in range(100)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert {(r.source, r.target) for r in found.collect()} == {("a", 700.0), ("b", 210.0), ("c", 90.0)}


def test_repeated_documents_follow_the_targets(spark):
    rows = [(i, "w " * (i % 9 + 1), "a" if i % 4 else "b") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    repeated = repeat_documents(docs)
    assert repeated.columns == docs.columns
    words = defaultdict(int)
    for r in repeated.collect():
        words[r.source] += r.text.count("w")
    targets = {r.source: r.target for r in mix_sources(docs).select("source", "target").distinct().collect()}
    assert all(abs(words[s] - targets[s]) <= 9 for s in targets)


def test_empty_tables(spark, no_docs):
    assert mix_sources(no_docs).collect() == []
    wordless = spark.createDataFrame([(1, None, "a"), (2, "", None)], "doc_id bigint, text string, source string")
    assert [r.taken for r in mix_sources(wordless).collect()] == [0, 0]
