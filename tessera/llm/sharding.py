"""Shards of near equal bytes by histogram sort.

Every row has a 64-bit key: the hash of its text, with the hash of its id in the
low bits, so that equal texts stand together but a large group of them can still
be cut. The shards are consecutive ranges of keys. To place the boundaries, each
partition counts its bytes below a set of probe keys; the summed counts narrow
the range of every boundary and give the next probes, until each boundary is
within tolerance. Only then do the rows move, once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged

_LEAST, _GREATEST = -(1 << 63), (1 << 63) - 1
_ID_BITS = 24
#: Each shard is sorted in so many pieces, by as many tasks.
_PIECES = 16


def totals_below(rows: DataFrame, probes: Sequence[int]) -> list[tuple[int, int]]:
    """Exact (bytes, rows) with a key below each of the sorted ``probes``; ``rows`` has key and size."""
    marks = rows.sparkSession.sparkContext.broadcast(np.array(probes, np.int64))

    def histogram(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sizes, counts = np.zeros(len(marks.value) + 1, np.int64), np.zeros(len(marks.value) + 1, np.int64)
        for frame in frames:
            at = np.searchsorted(marks.value, frame["key"].to_numpy(), side="right")
            np.add.at(sizes, at, frame["size"].to_numpy())
            counts += np.bincount(at, minlength=len(counts))
        filled = np.flatnonzero(counts)
        yield pd.DataFrame({"at": filled, "bytes": sizes[filled], "n": counts[filled]})

    parts = rows.select("key", "size").mapInPandas(histogram, "at bigint, bytes bigint, n bigint")
    summed = parts.groupBy("at").agg(F.sum("bytes"), F.sum("n")).collect()  # one row per probe at most
    table = np.zeros((len(probes) + 1, 2), np.int64)
    for at, size, n in summed:
        table[at] = size, n
    return [(int(a), int(b)) for a, b in table.cumsum(axis=0)[:-1]]


def find_splitters(
    rows: DataFrame, targets: Sequence[float], tolerances: Sequence[float], probes_each: int = 24
) -> list[tuple[int, int, int]]:
    """(key, bytes below, rows below) of the boundary nearest to each ascending target of bytes below it.

    A boundary is settled when it is within its tolerance, or when at most one
    row or key is left between the two keys around its target.
    """
    total = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    low = [(_LEAST, 0, 0)] * len(targets)
    high = [(_GREATEST, int(total[0] or 0), int(total[1]))] * len(targets)

    def nearest(i: int) -> tuple[int, int, int]:
        return min(low[i], high[i], key=lambda x: abs(x[1] - targets[i]))

    def is_open(i: int) -> bool:
        few = high[i][2] - low[i][2] <= 1 or high[i][0] - low[i][0] <= 1
        return not few and abs(nearest(i)[1] - targets[i]) > tolerances[i]

    while unsettled := [i for i in range(len(targets)) if is_open(i)]:
        probes = set()
        for i in unsettled:
            (a, *_), (b, *_) = low[i], high[i]
            probes.update(a + (b - a) * k // (probes_each + 1) for k in range(1, probes_each + 1))
        keys = sorted(probes - {_LEAST})
        found = [(key, *below) for key, below in zip(keys, totals_below(rows, keys))]
        sizes = [f[1] for f in found]
        for i in unsettled:
            at = int(np.searchsorted(sizes, targets[i], side="right"))
            low[i] = max(low[i], *found[max(0, at - 1) : at] or [low[i]], key=lambda x: x[0])
            high[i] = min(high[i], *found[at : at + 1] or [high[i]], key=lambda x: x[0])
    return [nearest(i) for i in range(len(targets))]


def assign_shards(
    docs: DataFrame,
    shards: int = 24,
    tolerance: float = 0.001,
    id_col: str = "doc_id",
    text_col: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Per row of ``docs``: id, size, text_crc32, shard, slot and the columns to ``carry``.

    A row's size is the UTF-8 length of its text plus 8; null texts have none.
    Shard sizes differ from equal ones by ``tolerance`` or, where single rows
    are larger, by about one row. Slots number the rows of a shard from 0 in
    key order. Rows that share text and id share their key and thus a shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    ids = (1 << _ID_BITS) - 1
    rows = staged(
        docs.select(
            F.col(id_col).alias("_id"),
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).bitwiseAND(F.lit(~ids)).bitwiseOR(F.xxhash64(F.col(id_col)).bitwiseAND(F.lit(ids))).alias("key"),
            *(F.col(c).alias(f"_carried_{i}") for i, c in enumerate(carry)),
        ),
        "shard-keys",
    )
    total = rows.agg(F.sum("size")).first()[0] or 0
    pieces = shards * _PIECES
    targets = [total * i / pieces for i in range(1, pieces)]
    tolerances = [total / pieces / 4 if i % _PIECES else total / shards * tolerance for i in range(1, pieces)]
    splitters = [(_LEAST, 0, 0), *find_splitters(rows, targets, tolerances)]
    bounds = docs.sparkSession.sparkContext.broadcast(np.array([s[0] for s in splitters[1:]], np.int64))

    @F.pandas_udf("int")
    def piece(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds.value, keys.to_numpy(), side="right"))

    # Rows ahead of each piece in its shard, as counted while placing the boundaries.
    ahead = F.array(*(F.lit(s[2] - splitters[i // _PIECES * _PIECES][2]).cast("bigint") for i, s in enumerate(splitters)))
    order = Window.partitionBy("piece").orderBy("key", "_id", "size")
    return rows.withColumn("piece", piece("key")).select(
        F.col("_id").alias(id_col),
        "size",
        "text_crc32",
        F.floor(F.col("piece") / _PIECES).cast("int").alias("shard"),
        (F.element_at(ahead, F.col("piece") + 1) + F.row_number().over(order) - 1).alias("slot"),
        *(F.col(f"_carried_{i}").alias(c) for i, c in enumerate(carry)),
    )


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of near equal bytes."""
    return assign_shards(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
