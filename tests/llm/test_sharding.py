"""Shards of near equal bytes: sizes, slots and text checksums."""

from __future__ import annotations

import zlib
from collections import defaultdict

from tessera.llm.sharding import assign_shards


def check(found, rows, shards, largest):
    assert len(found) == len(rows)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in found:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in found) == sorted(
        (doc, len((text or "").encode()) + 8, zlib.crc32((text or "").encode())) for doc, text, *_ in rows
    )
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) <= set(range(shards))
    mean = sum(sizes.values()) / shards
    assert all(abs(s - mean) <= 1.01 * largest + 0.002 * mean for s in sizes.values())


def test_odd_documents(odd_docs, odd_rows):
    check(assign_shards(odd_docs, shards=3).collect(), odd_rows, 3, max(len((r[1] or "").encode()) + 8 for r in odd_rows))


def test_one_text_holds_most_rows(spark):
    rows = [(i, "the same text" if i % 3 else f"text {i}") for i in range(6000)]
    found = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(6), shards=24)
    check(found.collect(), rows, 24, 21)
    assert found.select("shard").distinct().count() == 24


def test_empty_table(no_docs):
    assert assign_shards(no_docs).collect() == []
