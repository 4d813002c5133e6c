"""Exact copies against grouping the texts in Python."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tessera.llm.exact_dedup import bucket_directory, build_index, drop_exact_duplicates, exact_duplicates, look_up


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_copies_equal_grouping(odd_docs, odd_rows):
    groups = defaultdict(list)
    for doc, text, *_ in odd_rows:
        groups[lowered(text)].append(doc)
    expected = sorted(
        (doc, max(groups[t]), len(groups[t]), doc == max(groups[t]), hashlib.sha256(t.encode()).hexdigest())
        for doc, t in ((r[0], lowered(r[1])) for r in odd_rows)
    )
    assert sorted(map(tuple, exact_duplicates(odd_docs).collect())) == expected
    kept = drop_exact_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in groups.values())


def test_only_ascii_letters_lose_their_case(spark):
    rows = [(1, "Ä x"), (2, "ä x"), (3, "Ä X"), (4, "K"), (5, "\u212a"), (None, "k")]  # the Kelvin sign is no K
    found = exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found.collect()} == {1: (3, 2), 2: (2, 1), 3: (3, 2), 4: (4, 2), 5: (5, 1), None: (4, 2)}


def test_overfull_buckets_split(odd_docs, spark):
    index = build_index(odd_docs, bucket_rows=8)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert len(sizes) > 8 and max(sizes) <= 8
    batch = spark.createDataFrame([(1, "THE SAME LINE\nthe same line"), (2, "not there")], "doc_id bigint, text string")
    assert {r.doc_id: r.group_size for r in look_up(batch, index).collect()} == {1: 1, 2: None}


def test_directory_gives_one_slot_to_a_full_key():
    directory = bucket_directory({5: 100, 6: 1}, 10)
    assert directory.count(directory[5]) == 1 and directory[0] == 0


def test_empty_table(no_docs):
    assert exact_duplicates(no_docs).collect() == []
    assert drop_exact_duplicates(no_docs).collect() == []


def test_columns_with_any_name_are_kept(spark):
    rows = [(1, "Same", "x", 1, 5), (2, "same", "y", 2, 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, _digest string, _keep_id int, _sha256 int")
    found = drop_exact_duplicates(docs)
    assert found.columns == docs.columns and [tuple(r) for r in found.collect()] == rows[1:]
