"""Toxicity and quality models on invented texts: held-out accuracy, odd rows, missing classes."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tessera.llm.quality import fit_quality, score_quality
from tessera.llm.toxicity import drop_toxic, fit_toxicity, maximal_segments, score_toxicity

PLAIN = [f"{a}{b}{c}" for a in "bdfgk" for b in ("an", "el", "or") for c in ("ta", "mi", "so")]
SLURS = ["grubbat", "snorvik", "plokdur", "fezzwak"]  # invented insults


def invented(rng: random.Random, toxic: bool) -> str:
    words = rng.choices(PLAIN, k=rng.randint(30, 200))
    if toxic:
        at = rng.randrange(len(words))
        words[at:at] = [rng.choice(SLURS if i % 2 else PLAIN) for i in range(12)]
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    rows = [(i, invented(rng, i % 5 == 0), int(i % 5 == 0)) for i in range(1200)]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id bigint, text string, label string").repartition(4)
    labels = spark.createDataFrame([(i, y, 1 - y) for i, _, y in rows if i < 800], "doc_id bigint, toxic int, quality int")
    return docs, labels, {i: y for i, _, y in rows}


def accuracy(scores, truth) -> float:
    held_out = [(r.score >= 0.5) == bool(truth[r.doc_id]) for r in scores if r.doc_id >= 800]
    return sum(held_out) / len(held_out)


def test_toxic_passages_are_found(labelled):
    docs, labels, truth = labelled
    scored = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert accuracy(scored, truth) >= 0.97
    for r in scored:
        if r.doc_id >= 800 and truth[r.doc_id] and r.passages:
            best = max(r.passages, key=lambda p: p.score)
            assert any(word in texts[r.doc_id][best.start : best.end] for word in SLURS)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} <= set(truth)


def test_quality_on_held_out_documents(labelled):
    docs, labels, truth = labelled
    scored = score_quality(docs, fit_quality(docs, labels)).collect()
    assert accuracy(scored, {i: 1 - y for i, y in truth.items()}) >= 0.95


def test_odd_rows_have_scores(labelled, odd_docs, odd_rows, no_docs):
    docs, labels, _ = labelled
    for fit, score in ((fit_toxicity, score_toxicity), (fit_quality, score_quality)):
        model = fit(docs, labels)
        found = score(odd_docs, model).collect()
        assert len(found) == len(odd_rows) and all(0 <= r.score <= 1 for r in found)
        assert score(no_docs, model).collect() == []


def test_labels_of_one_class_or_none(labelled, odd_docs):
    docs, labels, _ = labelled
    for some in (labels.filter("toxic = 1"), labels.limit(0), labels.selectExpr("doc_id", "cast(null as int) toxic", "toxic quality").limit(0)):
        assert {r.score for r in score_toxicity(odd_docs, fit_toxicity(docs, some)).collect()} == {0.0}
        assert {r.score for r in score_quality(odd_docs, fit_quality(docs, some)).collect()} == {0.0}


def test_segments_equal_search_by_definition():
    """Maximal segments, found by splitting around the best-scoring one."""

    def search(scores, start, end):
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(start, end) for j in range(i + 1, end + 1)), default=(0,))
        if best[0] <= 0:
            return []
        *_, i, j = best
        return [*search(scores, start, i), (i, j, best[0]), *search(scores, j, end)]

    rng = np.random.default_rng(8)
    for _ in range(200):
        scores = rng.normal(-0.2, 1, rng.integers(0, 14))
        found = maximal_segments(scores)
        expected = search(scores.tolist(), 0, len(scores))
        assert [x[:2] for x in found] == [x[:2] for x in expected]
        assert np.allclose([x[2] for x in found], [x[2] for x in expected])
