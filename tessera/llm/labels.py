"""Training labels for text classifiers: folds by document id and a bounded sample."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: Column, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return (F.crc32(id_col.cast("string").cast("binary")) % folds).cast("int")


def labelled_sample(labels: DataFrame, label_col: str, id_col: str, max_rows: int) -> DataFrame:
    """(id, label) of about ``max_rows`` labelled documents at most, small enough to broadcast.

    Rows without id or label are left out and repeated ids count once, with
    their largest label. If there are more than ``max_rows`` labels, a share of
    the ids is taken by hash, so that reruns train on the same rows.
    """
    known = (
        labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(id_col)
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    slices = 1 << 20
    share = min(1.0, max_rows / max(1, known.count()))
    return known.filter(F.pmod(F.xxhash64(F.lit("label sample"), id_col), F.lit(slices)) < int(share * slices))


def training_texts(docs: DataFrame, sample: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text, label) of the labelled documents; the sample is broadcast, so texts stay where they are."""
    texts = docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.join(F.broadcast(sample), id_col)


def logistic_curve(x: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """(intercept, slope) of the lightly regularised logistic curve of ``labels`` over ``x``; the slope is not negative.

    Newton's steps are halved until they lower the loss, so the fit cannot swing
    between flat ends of the curve.
    """
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)

    def loss(b: np.ndarray) -> float:
        z = design @ b
        return float((np.logaddexp(0, z) - labels * z).sum() + ridge * b @ b / 2)

    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (labels - p) - ridge * beta)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step /= 2
        if np.abs(step).max() <= 1e-9:
            break
        beta += step
    return float(beta[0]), max(float(beta[1]), 0.0)
