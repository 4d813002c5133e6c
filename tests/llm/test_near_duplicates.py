"""Near-duplicate groups against comparing every pair of documents."""

from __future__ import annotations

import re

from tessera.llm import near_duplicates
from tessera.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(rows):
    sets = {doc: shingles(text) for doc, text, *_ in rows}
    group = {doc: doc for doc in sets}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {doc: (len(sets[doc]), root(doc)) for doc in sets}


def test_groups_equal_all_pairs(odd_docs, odd_rows):
    found = near_duplicate_groups(odd_docs).collect()
    assert len(found) == len(odd_rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(odd_rows)


def test_one_document_of_each_group_stays(odd_docs, odd_rows):
    groups = expected_groups(odd_rows)
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == {group for _, group in groups.values()}


def test_large_group_of_near_copies(spark):
    """Every made-up document differs from the first in one word, so any two of them differ in two."""
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[: i % 100], f"x{i}", *base[i % 100 + 1 :]])) for i in range(1500)]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7))
    assert {r.component_id for r in found.collect()} == {0}


def test_near_copies_behind_distant_ones_cost_few_comparisons(spark, monkeypatch):
    """Made-up copies: the first 40 differ from the text in three words, so they are similar to none of the others."""
    compared, similar = [], near_duplicates._similar

    def counted(pairs, *args):
        compared.append(pairs.count())
        return similar(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    base, rows = [f"w{i}" for i in range(100)], []
    for i in range(400):
        words = list(base)
        for place in (i, i + 33, i + 66) if i < 40 else (i,):
            words[place % 100] = f"x{i}"
        rows.append((i, " ".join(words)))
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected_groups(rows)
    assert sum(compared) < 10 * len(rows)


def test_empty_table(no_docs):
    assert near_duplicate_groups(no_docs).collect() == []
