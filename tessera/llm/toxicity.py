"""Toxic passages as maximum-scoring segments of word log-odds.

Each word scores the log of how much likelier it is in toxic than in clean
documents, less two standard errors. The split of a word's documents between
the two classes has a Dirichlet prior centred on the size of the classes, so
rare words score near zero. Inflected words can also be known by their first
letters. Every other word costs a little, and a linear-time scan finds all
maximal segments of a text: the passages that no longer or shorter one outscores.

How high clean text scores by chance follows an extreme-value law that depends
on its length. The law is fitted on clean documents; a document's evidence adds
up by how much its passages exceed it, and a logistic curve turns the evidence
into a probability.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labels import fold, labelled_sample, logistic_curve, training_texts
from tessera.llm.staging import read_table

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = (4, 5, 6)
_REMEMBERED = 500_000
PASSAGES = "array<struct<start:int,end:int,score:double,chance:double>>"


@dataclass(frozen=True)
class ToxicityModel:
    """``documents`` has (toxic, clean) document counts of each telling word or stem (``idio*``)."""

    documents: dict[str, tuple[int, int]] = field(default_factory=dict)
    toxic: int = 0
    clean: int = 0
    prior: float = 20.0
    gap: float = 0.05
    #: Extreme-value law of clean text: chance of a score s in n words is 1 - exp(-scale * n * exp(-rate * s)).
    rate: float = 1.0
    scale: float = 1.0
    intercept: float = -math.inf
    slope: float = 0.0

    def log_odds(self, toxic: float, clean: float) -> float:
        """Log-odds of a word in so many documents of each class, two standard errors closer to zero."""
        share = self.toxic / (self.toxic + self.clean)
        toxic, clean = toxic + self.prior * share, clean + self.prior * (1 - share)
        odds = math.log(toxic / share) - math.log(clean / (1 - share))
        return math.copysign(max(0.0, abs(odds) - 2 * math.sqrt(1 / toxic + 1 / clean)), odds)

    def word_scores(self, without: int | None = None) -> WordScores:
        """Scores by word; ``without`` leaves one document of that class out of all counts."""
        return WordScores(
            {w: self.log_odds(max(0, t - (without == 1)), max(0, c - (without == 0))) for w, (t, c) in self.documents.items()},
            self.gap,
        )


class WordScores(dict):
    """Score of any word: its own or its stems' strongest log-odds, less the gap cost.

    Remembers the words it has met, up to a fixed number.
    """

    def __init__(self, odds: dict[str, float], gap: float):
        super().__init__()
        self.odds, self.gap = odds, gap

    def __reduce__(self):
        return WordScores, (self.odds, self.gap)

    def __missing__(self, word: str) -> float:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = value = max((self.odds.get(f, 0.0) for f in _features(word)), key=abs) - self.gap
        return value


def _features(word: str) -> list[str]:
    return [word, *(word[:n] + "*" for n in _STEMS if len(word) > n)]


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """(first, end, score) of every maximal-scoring segment, in order (Ruzzo and Tompa).

    Runs of equal sign are added up first. Each candidate remembers the last
    one that starts lower, which keeps the search linear.
    """
    if not len(scores) or scores.max() <= 0:
        return []
    starts = np.flatnonzero(np.diff(scores > 0, prepend=not scores[0] > 0))
    ends = np.append(starts[1:], len(scores))
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, lower candidate
    total = 0.0
    for first, end, value in zip(starts.tolist(), ends.tolist(), np.add.reduceat(scores, starts).tolist()):
        before, total = total, total + value
        if value <= 0:
            continue
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= before:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                found.append((first, end, before, total, lower))
                break
            first, before = found[lower][0], found[lower][2]
            del found[lower:]
    return [(first, end, after - before) for first, end, before, after, _ in found]


def _word_segments(text: str, scores: WordScores) -> tuple[int, list[tuple[int, int, float]]]:
    words = _WORD.findall(text.lower())
    return len(words), maximal_segments(np.array([scores[w] for w in words]))


def _near_copy_keys(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Least hash of a text's word pairs, which near copies mostly share."""
    for frame in frames:
        keys = []
        for text in frame.text:
            words = _WORD.findall(text.lower())
            pairs = map(" ".join, zip(words, words[1:] or words))
            keys.append(min((zlib.crc32(p.encode()) for p in pairs), default=-1))
        yield pd.DataFrame({"id": frame.iloc[:, 0], "key": keys})


def _evidence(n_words: int, segments: list[tuple[int, int, float]], rate: float, scale: float) -> float:
    """By how much the passages exceed what clean text of this length reaches by chance, on a log scale."""
    level = math.log(scale * max(n_words, 1))
    return math.log1p(sum(np.logaddexp(0.0, rate * s - level) for *_, s in segments))


def _document_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Toxic and clean documents of each word, added up per batch."""
    for frame in frames:
        counts = (Counter(), Counter())
        for text, label in zip(frame.text, frame.label):
            counts[label].update({f for w in set(_WORD.findall(text.lower())) for f in _features(w)})
        words = list(counts[0] | counts[1])
        yield pd.DataFrame({"word": words, "toxic": [counts[1][w] for w in words], "clean": [counts[0][w] for w in words]})


def _extreme_value_law(best: np.ndarray, n_words: np.ndarray) -> tuple[float, float]:
    """Maximum-likelihood (rate, scale) for the best scores of clean documents of given lengths.

    Log-odds of independent words have rate 1; clean texts can only show that theirs is lower.
    """

    def slope(rate: float) -> float:
        weight = n_words * np.exp(-rate * (best - best.min()))
        return 1 / rate - best.mean() + (best * weight).sum() / weight.sum()

    low, high = 0.05, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if slope(middle) > 0 else (low, middle)
    return low, len(best) / float((n_words * np.exp(-low * best)).sum())


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_labelled: int = 200_000,
    min_share: float = 2e-6,
    min_z: float = 3.0,
    min_log_odds: float = 1.0,
) -> ToxicityModel:
    """Fit word log-odds and their calibration on about ``max_labelled`` labelled documents at most.

    Of near copies mostly one is used, so that a text sent a hundred times does
    not make its words telling. Words are kept if their log-odds differ from
    zero by ``min_z`` standard errors and by ``min_log_odds``, without which
    slight leanings of common words add up once there are many labels, and they make up ``min_share`` of all
    (document, word) pairs, which bounds the model to 1 / min_share words.
    Calibration scores each training document with that document left out of
    the counts. Without documents of both classes the model gives every text
    the score 0.
    """
    sample = labelled_sample(labels, label_col, id_col, max_labelled)
    kind = docs.schema[id_col].dataType.simpleString()
    keys = training_texts(docs, sample, id_col, text_col).mapInPandas(_near_copy_keys, f"id {kind}, key bigint")
    chosen = keys.groupBy("key").agg(F.min("id").alias(id_col)).select(id_col).distinct()
    texts = training_texts(docs, sample.join(chosen, id_col).persist(), id_col, text_col).select("text", "label")
    size = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if not (size.get(0) and size.get(1)):
        return ToxicityModel()
    model = ToxicityModel(toxic=size[1], clean=size[0])
    share = F.lit(size[1] / (size[0] + size[1]))
    counts = (
        texts.mapInPandas(_document_counts, "word string, toxic bigint, clean bigint")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .persist()
    )
    a, b = F.col("toxic") + model.prior * share, F.col("clean") + model.prior * (1 - share)
    odds = F.abs(F.log(a / share) - F.log(b / (1 - share)))
    z = odds / F.sqrt(1 / a + 1 / b)
    least = (counts.agg(F.sum(F.col("toxic") + F.col("clean"))).first()[0] or 0) * min_share
    telling = counts.filter((z >= min_z) & (odds >= min_log_odds) & (F.col("toxic") + F.col("clean") >= least)).toPandas()
    counts.unpersist()
    model = ToxicityModel(dict(zip(telling["word"], zip(telling["toxic"], telling["clean"]))), size[1], size[0])
    tables = docs.sparkSession.sparkContext.broadcast((model.word_scores(without=0), model.word_scores(without=1)))

    def left_out(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [_word_segments(t, tables.value[k]) for t, k in zip(frame.text, frame.label)]
            yield pd.DataFrame({"label": frame.label, "n": [n for n, _ in rows], "s": [[x[2] for x in r] for _, r in rows]})

    seen = texts.mapInPandas(left_out, "label int, n int, s array<double>").toPandas()
    n_words, best = seen.n.to_numpy(float).clip(1), np.array([max([0.0, *s]) for s in seen.s])
    clean = (seen.label == 0).to_numpy()
    rate, scale = _extreme_value_law(best[clean], n_words[clean])
    evidence = np.array([_evidence(n, [(0, 0, x) for x in s], rate, scale) for n, s in zip(n_words, seen.s)])
    intercept, slope = logistic_curve(evidence, seen.label.to_numpy(float))
    return replace(model, rate=rate, scale=scale, intercept=intercept, slope=slope)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", max_chance: float = 0.01
) -> DataFrame:
    """Per row of ``docs``: id, score (0 to 1) and its significant toxic passages.

    A passage has character offsets into the text, its log-odds, and the chance
    that clean text of the same length holds one as strong; those below
    ``max_chance`` are listed. Null and empty texts have no passages and get
    the score of a text without evidence.
    """
    shared = docs.sparkSession.sparkContext.broadcast((replace(model, documents={}), model.word_scores()))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        law, scores = shared.value
        for frame in frames:
            values, passages = [], []
            for text in frame.text:
                n_words, segments = _word_segments(text, scores)
                logit = law.intercept + law.slope * _evidence(n_words, segments, law.rate, law.scale)
                values.append(1 / (1 + math.exp(-max(logit, -700.0))) if logit > -math.inf else 0.0)
                chances = [-math.expm1(-law.scale * n_words * math.exp(-law.rate * s)) for *_, s in segments]
                listed = [(*x, p) for x, p in zip(segments, chances) if p <= max_chance]
                spans = [m.span() for m in _WORD.finditer(text)] if listed else []
                passages.append([{"start": spans[i][0], "end": spans[j - 1][1], "score": s, "chance": p} for i, j, s, p in listed])
            yield pd.DataFrame({id_col: frame[id_col], "score": values, "passages": passages})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(score, f"`{id_col}` {kind}, score double, passages {PASSAGES}")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a third of the documents never serves as training data."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    scored = score_toxicity(docs, fit_toxicity(docs, labels.filter(~held_out)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more, learning from all ``labels``."""
    rejected = score_toxicity(docs, fit_toxicity(docs, labels)).filter(F.col("score") >= threshold)
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
