"""Hard negatives for contrastive training: vectors of other labels that score almost like a positive.

Scores are exact inner products of whole numbers, by the method of Four
Russians. The numbers of every eight dimensions of an anchor have 256 possible
subset sums, which are worked out once. A candidate is stored as bit planes: for
each binary digit and group of eight dimensions one byte says which dimensions
have that digit. The byte looks up the sum of those dimensions in the anchor's
table, and the sums of a plane count with the value of its digit. Negative
numbers are in two's complement, so the highest plane counts as negative.

Anchors meet the candidates in blocks of bounded size. Positives are searched
first, among the candidates of the anchor's own label; their scores then bound
the range in which negatives are searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged

#: Anchors whose tables are used together; with 64 dimensions they take 1 MB.
_TABLE_ANCHORS = 64
#: Candidates scored together.
_SCORED_ROWS = 8192


def bit_planes(numbers: np.ndarray) -> np.ndarray:
    """Bytes (plane, group, row) of whole numbers (row, dimension), eight dimensions to a group."""
    digits = max(int(numbers.max(initial=0)).bit_length(), int(~numbers.min(initial=0)).bit_length()) + 1
    planes = [np.packbits(numbers >> d & 1, axis=1, bitorder="little").T for d in range(digits)]
    return np.ascontiguousarray(np.stack(planes).astype(np.uint8))


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (group, 256, anchor): for each byte the sum of the dimensions whose bits it has."""
    rows, width = anchors.shape
    padded = np.zeros((rows, -(-width // 8), 8), np.int64)
    padded.reshape(rows, -1)[:, :width] = anchors
    sums = np.zeros((padded.shape[1], 256, rows), np.int64)
    for bit in range(8):
        size = 1 << bit
        sums[:, size : 2 * size] = sums[:, :size] + padded[:, :, bit].T[:, None, :]
    return sums


def exact_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor) from ``subset_sums`` of the anchors and ``bit_planes`` of the rows."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for digit in range(len(planes) - 1, -1, -1):
        total <<= 1
        for table, places in zip(tables, planes[digit]):
            looked_up = table[places]
            if digit == len(planes) - 1:
                total -= looked_up
            else:
                total += looked_up
    return total


def highest(scores: np.ndarray, number: int) -> np.ndarray:
    """Places of the ``number`` highest scores, highest first and earlier places first among equals."""
    if len(scores) > number:
        least = np.partition(scores, len(scores) - number)[len(scores) - number]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        places = np.concatenate([above, equal[: number - len(above)]])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((places, -scores[places]))]


def _meet(
    anchors: DataFrame, candidates: DataFrame, keys: list[str], pick: Callable[[pd.DataFrame, np.ndarray, pd.DataFrame], Iterator[tuple]], schema: str
) -> DataFrame:
    """Rows that ``pick`` finds for each anchor in the scores of all candidates that share its ``keys``.

    ``pick`` gets some anchors, their scores (candidate, anchor) and the candidates in order of id.
    """

    def score(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple] = []
        rows = rows.sort_values("id", ignore_index=True)
        for low in range(0, len(rows) if len(asked) else 0, _SCORED_ROWS):
            part = rows[low : low + _SCORED_ROWS].reset_index(drop=True)
            planes = bit_planes(np.stack(part["numbers"]))
            for first in range(0, len(asked), _TABLE_ANCHORS):
                some = asked[first : first + _TABLE_ANCHORS]
                found += pick(some, exact_scores(subset_sums(np.stack(some["numbers"])), planes), part)
        return pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    anchors = anchors.toDF(*anchors.columns)  # both sides may come from one table
    return anchors.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInPandas(score, schema)


def _first(found: DataFrame, group: list[str], order: list[Column], number: int) -> DataFrame:
    """The first rows of each group with their ``rank``."""
    rank = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return found.withColumn("rank", rank).filter(F.col("rank") <= number)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null if any is null or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    block_rows: int = 16_384,
    block_anchors: int = 8_192,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows where ``anchors`` holds.

    A score is the inner product of both vectors, whose components are
    multiplied by ``scale`` and rounded down. An anchor's positives are its
    highest-scoring other rows of the same label; a positive's negatives are
    the highest-scoring rows of other labels that score between
    ``least_percent`` percent of the positive and the positive itself. Ties go
    to the smaller id. Pairs without such a negative have no row.

    Rows take no part if id, label or vector is null, if a component is null or
    not finite or so large that scores could exceed 64 bits, or if the vector
    has another length than that of the least usable id. Rows that repeat an id
    count once.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("string").alias("label"),
        whole_numbers(F.col(vector_col), scale).alias("numbers"),
        F.coalesce(anchors, F.lit(False)).alias("asks"),
    ).dropna()
    most = F.sqrt(F.lit(2.0**62) / F.greatest(F.size("numbers"), F.lit(1)))
    rows = rows.filter(F.forall("numbers", lambda x: x.between(-most, most)) & (F.size("numbers") > 0))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "numbers", "asks")).alias("row")).select("id", "row.*")
    rows = staged(rows, "mined-vectors")
    total, asking, width = rows.agg(F.count(F.lit(1)), F.count_if("asks"), F.min_by(F.size("numbers"), "id")).first()
    rows = rows.filter(F.size("numbers") == F.lit(width))
    blocks, parts = max(1, -(-total // block_rows)), max(1, -(-asking // block_anchors))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    part = F.pmod(F.xxhash64("id", F.lit("part")), F.lit(parts)).cast("int").alias("part")
    asked = rows.filter("asks").select("id", "label", "numbers", part)
    candidates = rows.select("id", "label", "numbers", block)

    def same_label(some: pd.DataFrame, scores: np.ndarray, others: pd.DataFrame) -> Iterator[tuple]:
        ids = others["id"].to_numpy()
        for column, anchor in enumerate(some["id"]):
            for at in highest(scores[:, column], positives + 1):
                if ids[at] != anchor:
                    yield anchor, ids[at], scores[at, column]

    found = _meet(
        asked.withColumn("block", every(blocks)), candidates.withColumn("part", every(parts)), ["label", "block", "part"],
        same_label, "anchor_id bigint, positive_id bigint, positive_score bigint",
    )
    best = staged(_first(found, ["anchor_id"], [F.desc("positive_score"), F.col("positive_id")], positives), "positives")
    wanted = best.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_set("positive_score")).alias("levels"))

    def other_labels(some: pd.DataFrame, scores: np.ndarray, others: pd.DataFrame) -> Iterator[tuple]:
        ids, labels = others["id"].to_numpy(), others["label"].to_numpy()
        for column, (anchor, label, levels) in enumerate(zip(some["id"], some["label"], some["levels"])):
            mine = scores[:, column]
            # Levels below zero have no range: 80 percent of them lies above them.
            near = np.flatnonzero((mine <= levels[-1]) & (mine >= levels[0] * (least_percent / 100) - 1) & (labels != label))
            for level in map(int, levels):
                inside = near[(mine[near] <= level) & (mine[near] >= -(-level * least_percent // 100))]
                for at in inside[highest(mine[inside], negatives)]:
                    yield anchor, level, ids[at], mine[at]

    found = _meet(
        asked.join(wanted, "id").withColumn("block", every(blocks)), candidates.withColumn("part", every(parts)), ["block", "part"],
        other_labels, "anchor_id bigint, positive_score bigint, negative_id bigint, negative_score bigint",
    )
    order = [F.desc("negative_score"), F.col("negative_id")]
    mined = _first(found, ["anchor_id", "positive_score"], order, negatives)
    return best.drop("rank").join(mined, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh one counts under the next label."""
    vectors = read_table(spark, tables, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
