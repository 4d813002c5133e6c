"""Hooks for user logic: per-record map, per-key reduce, and external commands.

User functions work on pandas batches moved by Arrow, never row by row.

- :func:`map_records` hands each partition's batches to a function that may
  emit zero or more output records per input record.
- :func:`reduce_groups` hands all values of each key to a function. With a
  ``combine`` function the work is split: values are first reduced within
  every input batch, then the partial results of each key are combined, so
  one hot key no longer lands whole on one task. With ``lists`` the function
  takes plain lists and returns tuples, which suits tables of many small keys.
- :func:`pipe_command` streams lines through an external program on every
  task, grouping by the text before the first tab in between when a reducer
  command is given, like a streaming map/reduce job.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MapFn = Callable[[pd.DataFrame], pd.DataFrame]
ReduceFn = Callable[[tuple, pd.DataFrame], pd.DataFrame] | Callable[[tuple, dict[str, list]], list[tuple]]
#: Reduces all keys of a frame.
_FrameFn = Callable[[pd.DataFrame], pd.DataFrame]


def map_records(df: DataFrame, fn: MapFn, schema: str) -> DataFrame:
    """Apply ``fn`` to every batch of records; it returns the output records for that batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)


def _on_frames(keys: list[str], fn: ReduceFn) -> _FrameFn:
    """``fn`` takes the rows of a key as a pandas frame and returns one."""

    def apply(rows: pd.DataFrame) -> pd.DataFrame:
        groups = rows.groupby(keys, sort=False, dropna=False)
        return pd.concat([fn(k if isinstance(k, tuple) else (k,), g) for k, g in groups], ignore_index=True)

    return apply


def _on_lists(keys: list[str], fn: ReduceFn, schema: str) -> _FrameFn:
    """``fn`` takes the values of a key as one list per column and returns tuples; no frame is built per key."""
    names = StructType.fromDDL(schema).names

    def apply(rows: pd.DataFrame) -> pd.DataFrame:
        codes = _key_codes(rows, keys)
        order = np.argsort(codes, kind="stable")
        starts = np.flatnonzero(np.diff(codes[order], prepend=-1)).tolist()
        columns = {c: rows[c].iloc[order].tolist() for c in rows.columns}
        found = []
        for start, end in zip(starts, [*starts[1:], len(rows)]):
            found += fn(tuple(columns[k][start] for k in keys), {c: v[start:end] for c, v in columns.items()})
        return pd.DataFrame(found, columns=names)

    return apply


def _key_codes(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    return rows.groupby(keys, sort=False, dropna=False).ngroup().to_numpy()


def _per_key(df: DataFrame, keys: list[str], apply: _FrameFn, schema: str) -> DataFrame:
    """Reduce every key with ``apply``, many keys per Python call.

    Rows are clustered and sorted by key, then each partition streams through
    pandas: complete keys of a batch are reduced at once, and the last key of
    a batch, which may continue in the next one, waits for its other rows.
    Only the rows of one key are ever held beyond a batch.
    """
    ordered = df.repartition(*keys).sortWithinPartitions(*keys)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            before = [w[keys].tail(1) for w in waiting[-1:]]
            codes = _key_codes(pd.concat([*before, batch[keys]], ignore_index=True), keys)
            goes_on, codes = codes[0] == codes[-1], codes[len(before) :]
            if waiting and goes_on:
                waiting.append(batch)
                continue
            last = codes == codes[-1]
            if waiting or not last.all():
                yield apply(pd.concat([*waiting, batch[~last]], ignore_index=True))
            waiting = [batch[last]]
        if waiting:
            yield apply(pd.concat(waiting, ignore_index=True))

    return ordered.mapInPandas(run, schema)


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    fn: ReduceFn,
    schema: str,
    combine: ReduceFn | None = None,
    combine_schema: str | None = None,
    lists: bool = False,
) -> DataFrame:
    """Apply ``fn(key, values)`` to all values of each key.

    ``fn`` receives the grouping key tuple and a pandas DataFrame of the
    group's rows. Without ``combine`` each key's rows reach ``fn`` as one
    group. With ``combine``, ``fn`` produces partial results
    (``combine_schema``, keys included) and runs map-side on every batch
    before the shuffle, like a combiner; ``combine`` then merges the partial
    results of each key. A hot key is thus reduced on every task holding it,
    and only its partial results travel. Keys are handed to Python many at a
    time (see :func:`_per_key`), not one call per key.

    A pandas frame per key costs about a millisecond. With ``lists``, ``fn``
    and ``combine`` receive a dict of column name to list of values instead,
    and return a list of tuples in the order of their schema.
    """
    keys = list(keys)

    def on_keys(fn: ReduceFn, schema: str) -> _FrameFn:
        return _on_lists(keys, fn, schema) if lists else _on_frames(keys, fn)

    if combine is None:
        return _per_key(df, keys, on_keys(fn, schema), schema)
    partial = on_keys(fn, combine_schema or schema)

    def combine_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not batch.empty:
                yield partial(batch)

    partials = df.mapInPandas(combine_batches, combine_schema or schema)
    return _per_key(partials, keys, on_keys(combine, schema), schema)


def pipe_command(
    lines: DataFrame,
    mapper: str,
    reducer: str | None = None,
    line_col: str = "line",
    env: dict[str, str] | None = None,
) -> DataFrame:
    """Run ``mapper`` over every partition's lines, then ``reducer`` over lines grouped by key.

    The key is the text before the first tab. Commands run with a byte-wise C
    locale unless ``env`` says otherwise; a command exiting non-zero fails the
    job. Returns (line) rows of what the last command printed.
    """
    spark = lines.sparkSession
    run_env = {"LC_ALL": "C", "PATH": os.environ.get("PATH", "/usr/bin:/bin")}
    run_env.update(env or {})
    mapped = lines.select(line_col).rdd.map(lambda r: r[0]).pipe(mapper, env=run_env, checkCode=True)
    out = spark.createDataFrame(mapped.map(lambda s: (s,)), "line STRING")
    if reducer is None:
        return out
    key = F.substring_index(F.col("line"), "\t", 1)
    grouped = out.repartition(key).sortWithinPartitions(key)
    reduced = grouped.rdd.map(lambda r: r[0]).pipe(reducer, env=run_env, checkCode=True)
    return spark.createDataFrame(reduced.map(lambda s: (s,)), "line STRING")
