"""File sources and sinks round-trip; user hooks reproduce built-in results; late data is dropped.

All rows here are made up for the tests.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest

from tessera.operators import citations as X
from tessera.operators import custom as U
from tessera.operators import ticks as T
from tessera.sources.sequence import read_sequence_file, write_sequence_file
from tessera.sources.store import scratch_path
from tessera.sources.text import read_kv_lines, read_kv_text, read_text_lines, write_bars_text, write_kv_text

from test_golden import  tick_cells


def local(path: str) -> str:
    return path.removeprefix("file:")


def test_text_lines_keep_blanks_and_quotes(spark):
    folder = local(scratch_path(spark, "lines"))
    os.makedirs(folder)
    with open(f"{folder}/a.txt", "w", encoding="utf-8") as fh:
        fh.write('"CITING","CITED"\n\n  x ,y\nø,日\n')
    assert [r.line for r in read_text_lines(spark, folder).collect()] == ['"CITING","CITED"', "", "  x ,y", "ø,日"]
    kv = [tuple(r) for r in read_kv_text(spark, folder).collect()]
    assert kv == [('"CITING"', '"CITED"'), ("", ""), ("  x ", "y"), ("ø", "日")]


def test_sequence_file_round_trip(spark):
    path = scratch_path(spark, "seq")
    rows = [("a", "b,c"), ("", ""), ("ø", "日"), ("a", "b,c")]
    write_sequence_file(spark.createDataFrame(rows, "key STRING, value STRING"), path)
    assert sorted(map(tuple, read_sequence_file(spark, path).collect())) == sorted(rows)


def test_kv_and_bar_sinks_round_trip(spark):
    path = scratch_path(spark, "kv")
    df = spark.createDataFrame([(7, 3), (10, 2)], "cited INT, n BIGINT")
    write_kv_text(df, path, "cited", "n")
    assert sorted(r.line for r in read_text_lines(spark, path).collect()) == ["10\t2", "7\t3"]
    bars = T.bars_from_cells(tick_cells(spark), 3600)
    out = scratch_path(spark, "bars")
    write_bars_text(bars, out)
    back = read_kv_lines(spark, out).collect()
    parsed = {r.line_key: [float(x) for x in r.line_value.split(",")] for r in back}
    for b in bars.collect():
        assert parsed[f"{b.ric}|{b.bar_s}"] == [b.open, b.high, b.low, b.close, b.volume, float(b.n_ticks)]


def test_pipe_command_keeps_every_line_and_fails_on_bad_exit(spark):
    # Made-up count lines with spaces, non-ASCII letters and ties.
    lines = ["a b\t3", "ø\t10", "日\t1", "z\t3"]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING").repartition(3)
    out = U.pipe_command(df, "sort -r -nk 2", "sort -r -nk 2")
    assert sorted(r.line for r in out.collect()) == sorted(lines)
    with pytest.raises(Exception):
        U.pipe_command(df, "false").collect()


def test_user_map_and_reduce_reproduce_the_inverted_index(spark):
    lines = ["101,7", "102,7", "103,07", ",7", "101,8", "104,10", "104,10", '"CITING","CITED"']
    edges = X.cut_lines(spark.createDataFrame([(x,) for x in lines], "line STRING")).select("key", "value")

    def swap(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": batch["value"], "value": batch["key"]})

    def join_sorted(key, rows: pd.DataFrame) -> pd.DataFrame:
        keys = sorted((k for k in rows["value"] if k != ""), key=lambda k: k.encode("utf-8"))
        return pd.DataFrame({"cited": [key[0]], "citing_list": [",".join(keys)]})

    swapped = U.map_records(edges, swap, "key STRING, value STRING")
    index = U.reduce_groups(swapped, ["key"], join_sorted, "cited STRING, citing_list STRING")
    assert sorted(map(tuple, index.collect())) == sorted(map(tuple, X.inverted_index(edges).collect()))


def test_reduce_groups_keeps_null_keys(spark):
    rows = spark.createDataFrame([("a", 1), (None, 2), (None, 3), ("a", 4)], "k string, n bigint").repartition(2)

    def total(key, group):
        return pd.DataFrame({"k": [key[0] if isinstance(key[0], str) else None], "n": [int(group["n"].sum())]})

    for combine in (None, total):
        found = U.reduce_groups(rows, ["k"], total, "k string, n bigint", combine=combine)
        assert {tuple(r) for r in found.collect()} == {("a", 5), (None, 5)}


def test_reduce_groups_with_lists_takes_keys_longer_than_a_batch(spark):
    """Keys that fill several batches, end with one, or are null; lists and frames give the same rows."""
    sizes = {"a": 25, "b": 5, "c": 10, None: 30, "d": 1}
    rows = spark.createDataFrame([(k, i) for k, n in sizes.items() for i in range(n)], "k string, n int").repartition(3)

    def listed(key, values):
        return [(key[0], sum(values["n"])), (key[0], -1)]

    def framed(key, group):
        return pd.DataFrame(listed(key, group), columns=["k", "n"]).astype({"k": object}).replace({float("nan"): None})

    expected = sorted((str(k), n) for k, size in sizes.items() for n in (size * (size - 1) // 2, -1))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
    try:
        for fn, lists in ((listed, True), (framed, False)):
            found = U.reduce_groups(rows, ["k"], fn, "k string, n bigint", lists=lists).collect()
            assert sorted((str(r.k), r.n) for r in found) == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_sample_does_not_depend_on_the_layout(spark):
    lines = spark.range(4000).selectExpr("'f' as file", "id as byte_offset", "'1' as key", "'2' as value")
    few, many = (X.sample_edges(lines.repartition(n), 0.25).select("byte_offset") for n in (1, 7))
    assert few.exceptAll(many).isEmpty() and many.exceptAll(few).isEmpty()
    assert 800 < few.count() < 1200
