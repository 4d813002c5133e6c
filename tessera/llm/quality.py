"""Text quality by naive Bayes support vectors.

A text is the set of its n-grams: words, word pairs, and triples of word shapes
(case, digits, punctuation, repetition), hashed into a fixed number of features.
Each n-gram's indicator is scaled by the log-ratio of its counts in good and bad
documents, and a linear hinge-loss model is fitted to the scaled indicators by
dual coordinate descent. A logistic curve fitted on training documents that the
model has not seen turns margins into probabilities.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labels import fold, labelled_sample, training_texts
from tessera.llm.staging import read_table

_TOKEN = re.compile(r"\w+|[^\w\s]+")
_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_REMEMBERED = 500_000


@dataclass(frozen=True)
class QualityModel:
    """One weight per hashed n-gram, log-count ratio included; the score is 1 / (1 + exp(-(a + b * margin)))."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    intercept: float
    slope: float

    def score(self, ngrams: np.ndarray) -> float:
        """Probability of good quality for a text with these n-grams."""
        length = float(np.sqrt(np.square(self.ratios[ngrams]).sum())) or 1.0
        margin = float(self.weights[ngrams].sum()) / length + self.bias
        return float(1 / (1 + np.exp(-np.clip(self.intercept + self.slope * margin, -500, 500))))


def _shape(token: str) -> str:
    if not (token[0].isalnum() or token[0] == "_"):
        return token[:3]
    if token.isdigit():
        return "0"
    if token.islower():
        return "a"
    return "A" if token.isupper() and len(token) > 1 else "Aa"


class _TokenCodes(dict):
    """Hash of a token in the high half and of its shape in the low half, for the words met lately."""

    def __missing__(self, token: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[token] = code = zlib.crc32(token.lower().encode()) << 32 | zlib.crc32(_shape(token).encode())
        return code


_CODES = _TokenCodes()


def _hashed(*parts: np.ndarray) -> np.ndarray:
    code = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        code = (code ^ part) * _MIX
        code ^= code >> np.uint64(29)
    return (code >> np.uint64(64 - _BITS)).astype(np.int32)


def ngram_features(text: str) -> np.ndarray:
    """Sorted distinct hashed n-grams of a text; none for an empty one."""
    tokens = _TOKEN.findall(text)
    if not tokens:
        return np.zeros(0, np.int32)
    codes = np.fromiter((_CODES[t] for t in tokens), np.uint64, len(tokens))
    words, shapes = codes >> np.uint64(32), codes & np.uint64(0xFFFFFFFF)
    shapes = shapes + np.append(False, words[1:] == words[:-1]).astype(np.uint64)  # a repeated word has a shape of its own
    grams = [_hashed(words), _hashed(words[:-1], words[1:]), _hashed(shapes[:-2], shapes[1:-1], shapes[2:])]
    return np.unique(np.concatenate(grams))


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Log-ratio of each n-gram's share among good documents to that among bad ones."""
    good, bad = (
        np.bincount(np.concatenate([r for r, y in zip(rows, labels) if y == k] or [np.zeros(0, int)]), minlength=1 << _BITS)
        + smoothing
        for k in (1, 0)
    )
    return (np.log(good / good.sum()) - np.log(bad / bad.sum())).astype(np.float32)


def dual_coordinate_descent(
    rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, epochs: int = 15
) -> tuple[np.ndarray, float]:
    """(weights, bias) of the hinge-loss model over unit-length rows of scaled indicators."""
    values = [ratios[r] / (np.linalg.norm(ratios[r]) or 1.0) for r in rows]
    signs = np.where(labels == 1, 1.0, -1.0)
    # Both classes weigh the same in total, however rare one of them is.
    limits = cost * len(rows) / (2 * np.where(labels == 1, max(1, (labels == 1).sum()), max(1, (labels == 0).sum())))
    weights, bias, dual = np.zeros(1 << _BITS), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            step = np.clip(dual[i] - slack / 2, 0, limits[i]) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * signs[i] * values[i]
                bias += step * signs[i]
    return weights, bias


def _calibrated(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    x = np.stack([np.ones_like(margins), margins], axis=1)
    beta, ridge = np.array([0.0, 1.0]), np.diag([1e-2, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ beta)
        beta += np.clip(step, -2, 2)
    return float(beta[0]), max(float(beta[1]), 0.0)


def _ngram_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"id": frame.iloc[:, 0].astype(str), "label": frame.label, "ngrams": [ngram_features(t) for t in frame.text]})


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_labelled: int = 20_000,
) -> QualityModel | None:
    """Fit on about ``max_labelled`` labelled documents at most; None unless both classes occur.

    Three quarters of the sample fit the model and the rest calibrates it.
    Near copies of a document fall on either side, as they do in use. The sample
    is bounded, so one task holds it; only the model reaches the driver.
    """
    sample = labelled_sample(labels, label_col, id_col, max_labelled)
    seen = training_texts(docs, sample, id_col, text_col).mapInPandas(_ngram_rows, "id string, label int, ngrams array<int>")
    fitted = seen.groupBy().applyInPandas(_fitted, "weights binary, ratios binary, bias double, intercept double, slope double")
    found = fitted.first()
    if found is None:
        return None
    weights, ratios = (np.frombuffer(found[c], np.float32) for c in ("weights", "ratios"))
    return QualityModel(weights, ratios, found["bias"], found["intercept"], found["slope"])


def _fitted(seen: pd.DataFrame) -> pd.DataFrame:
    """One row with the model of the n-gram rows (id, label, ngrams), or none if a class is missing."""
    columns = ["weights", "ratios", "bias", "intercept", "slope"]
    seen = seen.sort_values("id", ignore_index=True)
    y, rows = seen.label.to_numpy(), [np.asarray(r, np.int32) for r in seen.ngrams]
    if len(set(y)) < 2:
        return pd.DataFrame(columns=columns)
    fits = np.array([zlib.crc32(b"fit" + i.encode()) % 4 > 0 for i in seen.id])
    if len(set(y[fits])) < 2 or len(set(y[~fits])) < 2:
        fits = np.ones(len(y), bool)
    fit_rows = [r for r, f in zip(rows, fits) if f]
    ratios = log_count_ratios(fit_rows, y[fits])
    weights, bias = dual_coordinate_descent(fit_rows, y[fits], ratios)
    model = QualityModel((weights * ratios).astype(np.float32), ratios, bias, 0.0, 1.0)
    rest = fits.all() | ~fits
    scores = np.array([model.score(r) for r, k in zip(rows, rest) if k]).clip(1e-12, 1 - 1e-12)
    law = _calibrated(np.log(scores / (1 - scores)), y[rest])
    return pd.DataFrame([(model.weights.tobytes(), ratios.tobytes(), bias, *law)], columns=columns)


def score_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) per row of ``docs``: the probability that the text is good.

    Null and empty texts have no n-grams and get the model's base score; without
    a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for frame in frames:
            scores = [fitted.score(ngram_features(t)) if fitted else 0.0 for t in frame.text]
            yield pd.DataFrame({id_col: frame[id_col], "score": scores})

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(score, f"`{id_col}` {kind}, score double")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document; a quarter of the documents never serves as training data."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = fold(F.col("doc_id"), 4) == 2
    scored = score_quality(docs, fit_quality(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
