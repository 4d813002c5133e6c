"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a bounded sample turns vectors into binary codes whose
Hamming distance follows the angle between vectors. Codes are cut into
substrings, each with its own index. Two codes within a Hamming radius agree up
to radius / substrings bits in one substring at least, so probing the buckets
that close to the query in every index retrieves all codes within the radius.
The vectors behind them are then ranked by exact cosine.

Queries meet the indexed vectors in blocks of bounded size: each task builds the
indexes of one block and answers one block of queries.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import read_table

_BITS_EACH = 16
_POPCOUNT = np.array([bin(i).count("1") for i in range(256)], np.uint8)


@dataclass(frozen=True)
class BinaryCoder:
    """``rotation`` maps centred unit vectors to code bits; ``radius`` covers the neighbours seen in the sample."""

    mean: np.ndarray
    rotation: np.ndarray
    radius: int

    def encode(self, unit: np.ndarray) -> np.ndarray:
        """Codes as bytes, padded to whole substrings."""
        bits = np.packbits((unit - self.mean) @ self.rotation > 0, axis=1)
        return np.pad(bits, ((0, 0), (0, -bits.shape[1] % (_BITS_EACH // 8))))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_codes(sample: np.ndarray, neighbours: int, coverage: float = 0.985, iterations: int = 40) -> BinaryCoder:
    """Iterative quantisation: principal axes, rotated so that little is lost by taking signs.

    The radius covers the share ``coverage`` of the true neighbours of sample
    vectors within the sample. The full table is denser, so its neighbours are closer.
    """
    unit = _unit(np.unique(sample, axis=0))
    mean = unit.mean(axis=0)
    _, _, axes = np.linalg.svd(unit - mean, full_matrices=False)
    projected = (unit - mean) @ axes.T
    turn, _ = np.linalg.qr(np.random.default_rng(11).normal(size=(len(axes), len(axes))))
    for _ in range(iterations):
        left, _, right = np.linalg.svd(np.where(projected @ turn > 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    coder = BinaryCoder(mean, axes.T @ turn, len(axes))
    if len(unit) < 20 * neighbours:
        return coder
    codes, queries = coder.encode(unit), np.arange(0, len(unit), max(1, len(unit) // 300))
    cosine = unit[queries] @ unit.T
    cosine[np.arange(len(queries)), queries] = -2
    near = np.argsort(-cosine, axis=1)[:, :neighbours]
    distances = _POPCOUNT[codes[queries][:, None, :] ^ codes[near]].sum(axis=2)
    return BinaryCoder(mean, coder.rotation, int(np.quantile(distances, coverage)) + 1)


class MultiIndex:
    """One index per substring of the codes: the rows of each bucket that occurs."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.tables = []
        for part in np.ascontiguousarray(codes).view(np.uint16).T:
            rows = np.argsort(part, kind="stable")
            values, starts = np.unique(part[rows], return_index=True)
            self.tables.append((values, starts, np.append(starts[1:], len(rows)), rows))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Rows whose code differs from ``code`` in ``radius`` bits at most."""
        near = np.zeros(len(self.codes), bool)
        for value, (values, starts, ends, rows) in zip(code.view(np.uint16), self.tables):
            differs = values ^ value
            close = _POPCOUNT[differs & 255] + _POPCOUNT[differs >> 8] <= radius // len(self.tables)
            marks = np.zeros(len(rows) + 1, np.int32)
            marks[starts[close]] += 1
            marks[ends[close]] -= 1
            near[rows[np.cumsum(marks[:-1]) > 0]] = True
        found = np.flatnonzero(near)
        return found[_POPCOUNT[self.codes[found] ^ code].sum(axis=1) <= radius]


def usable_vector(vector: Column) -> Column:
    """True for vectors of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame,
    queries: Column,
    neighbours: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    sample_rows: int = 4096,
    block_rows: int = 16384,
    block_queries: int = 4096,
) -> DataFrame:
    """(query_id, rank, id, score) for the rows of ``vectors`` where ``queries`` holds, against all other rows.

    Nearest first by cosine in double precision, ties to the smaller id. The
    codes are learned on about ``sample_rows`` vectors; every vector is
    indexed. A query that finds too few codes in its radius widens it, so each
    gets ``neighbours`` rows or all there are. Vectors that are null, zero, of
    non-finite numbers, or of another length than the first usable one by id
    take no part. Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    usable = vectors.select(
        F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), queries.alias("asks")
    ).filter(usable_vector(F.col("vector")))
    total, asking, width = usable.agg(
        F.count(F.lit(1)), F.count_if("asks"), F.min_by(F.size("vector"), "id")
    ).first()
    if not asking:
        return spark.createDataFrame([], f"query_id bigint, rank int, `{id_col}` bigint, score double")
    usable = usable.filter(F.size("vector") == width)
    slices = 1 << 20
    share = F.pmod(F.xxhash64(F.lit("sample"), "id"), F.lit(slices)) < int(slices * min(1.0, sample_rows / total))
    sample = usable.filter(share).select("vector").toPandas()["vector"]
    coder = learn_codes(np.stack(sample if len(sample) > 1 else usable.limit(2).toPandas()["vector"]), neighbours)
    shared = spark.sparkContext.broadcast(coder)
    blocks, query_blocks = -(-total // block_rows), -(-asking // block_queries)

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int")
    indexed = usable.select("id", "vector", block.alias("block"), every(query_blocks).alias("part"))
    asked = usable.filter("asks").select("id", "vector", every(blocks).alias("block"), query_block.alias("part"))

    def search(rows: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asks):
            ids, unit, wanted = rows["id"].to_numpy(), np.stack(rows["vector"]), np.stack(asks["vector"])
            norms = np.sqrt(np.square(unit).sum(axis=1))
            index = MultiIndex(shared.value.encode(_unit(unit)))
            for query, vector, code in zip(asks["id"], wanted, shared.value.encode(_unit(wanted))):
                radius, at = shared.value.radius, np.zeros(0, int)
                while True:
                    at = index.within(code, radius)
                    at = at[ids[at] != query]
                    if len(at) >= neighbours or radius >= 8 * code.size:
                        break
                    radius += _BITS_EACH // 4
                scores = (unit[at] * vector).sum(axis=1) / (norms[at] * np.sqrt(np.square(vector).sum()))
                best = np.lexsort((ids[at], -scores))[:neighbours]
                found += zip([query] * len(best), ids[at][best], scores[best])
        return pd.DataFrame(found, columns=["query_id", "id", "score"])

    best = (
        indexed.groupBy("block", "part")
        .cogroup(asked.groupBy("block", "part"))
        .applyInPandas(search, "query_id bigint, id bigint, score double")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_vectors(read_table(spark, tables, "embeddings"), F.col("vec_id") % 50 == 0)
