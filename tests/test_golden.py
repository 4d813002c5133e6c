"""Hand-traced cases on small rows built here, including odd ones.

The citation and tick rows below are made up for the tests.
"""

from __future__ import annotations

import struct

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.functions.keys import cut_at_first, floor_bucket
from tessera.functions.numbers import decode_be_double, java_double_string, strict_int
from tessera.operators import cells as C
from tessera.operators import citations as X
from tessera.operators import ordering as O
from tessera.operators import ticks as T

CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value BINARY"

# Made-up citation lines: a header, repeats and a cited item written two ways.
CITATION_LINES = ['"CITING","CITED"', "101,7", "102,7", "103,7", "101,8", "102,8", "103,9", "104,10", "104,10"]

# Made-up ticks: (ric, epoch_s, price, volume); None means the cell is absent.
TICKS = [
    ("AAPL", 1357137005, 550.0, 10.0),
    ("AAPL", 1357137010, 551.0, 20.0),
    ("MSFT", 1357137000, 27.5, 100.0),
    ("MSFT", 1357137020, 28.0, 200.0),
    ("MSFT", 1357137040, 27.0, None),
    ("MSFT", 1357137059, 27.25, 50.0),
    ("MSFT", 1357137060, 27.75, 10.0),
    ("MSFT", 1357223400, 29.0, 5.0),
    ("MSFT", 1357223401, 29.5, 5.0),
    ("ORCL", 1357137000, 34.0, 1.0),
    ("ORCL", 1357137030, 34.25, 2.0),
    ("ORCL", 1359815400, 36.0, 3.0),
]


def be(x: float) -> bytes:
    return struct.pack(">d", x)


def tick_cells(spark, ticks=TICKS, version=1):
    rows = []
    for ric, t, p, v in ticks:
        key = f"{ric}|{t}"
        if p is not None:
            rows.append((key, "TsData", "TRDPRC_1", version, be(p)))
        if v is not None:
            rows.append((key, "TsData", "TRDVOL_1", version, be(v)))
    return spark.createDataFrame(rows, CELL_SCHEMA)


def edges(spark, lines=CITATION_LINES):
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    return X.cut_lines(df)


def test_inverted_index_keeps_header_and_repeats(spark):
    got = dict(X.inverted_index(edges(spark)).collect())
    assert got == {'"CITED"': '"CITING"', "10": "104,104", "7": "101,102,103", "8": "101,102", "9": "103"}


def test_counts_histogram_and_ranking(spark):
    e = X.drop_header_rows(edges(spark))
    counts = X.citation_counts(e)
    assert dict(counts.collect()) == {7: 3, 8: 2, 9: 1, 10: 2}
    assert dict(X.citation_histogram(counts).collect()) == {1: 1, 2: 2, 3: 1}
    ranked = O.rank_by_count(counts, "n_citations", "cited").orderBy("pos").collect()
    assert [(r.cited, r.n_citations, r.pos) for r in ranked] == [(7, 3, 1), (8, 2, 2), (10, 2, 3), (9, 1, 4)]
    by_key = O.sort_by_key(counts, "cited").orderBy("pos").collect()
    assert [r.cited for r in by_key] == [7, 8, 9, 10]


def test_empty_keys_are_removed_from_lists(spark):
    got = X.inverted_index(edges(spark, ["b,x", ",x", "a,x", "a,x"])).collect()
    assert [tuple(r) for r in got] == [("x", "a,a,b")]


def test_cut_at_first_separator(spark):
    df = spark.createDataFrame([("a,b,c",), ("a",), (",b",), ("",)], "line STRING")
    k, v = cut_at_first(F.col("line"))
    assert [tuple(r) for r in df.select(k, v).collect()] == [("a", "b,c"), ("a", ""), ("", "b"), ("", "")]


def test_header_marker_is_case_sensitive_anywhere(spark):
    df = spark.createDataFrame([("xCITINGx", "1"), ("citing", "2")], "key STRING, value STRING")
    assert [r.key for r in X.drop_header_rows(df).collect()] == ["citing"]


@pytest.mark.parametrize("text, want", [("007", 7), ("+5", 5), ("-3", -3)])
def test_strict_int_accepts(spark, text, want):
    assert spark.createDataFrame([(text,)], "t STRING").select(strict_int("t")).first()[0] == want


@pytest.mark.parametrize("text", [" 12", "1.5", "", "2147483648", "١٢"])
def test_strict_int_fails_the_job(spark, text):
    with pytest.raises(Exception, match="not a int"):
        spark.createDataFrame([(text,)], "t STRING").select(strict_int("t")).collect()


def test_row_key_shapes(spark):
    keys = ["A|1", "A|1|", "|1", "A", "A|", "A||1", "A|1|2"]
    df = spark.createDataFrame([(k, "TsData", "TRDPRC_1", 1, be(1.0)) for k in keys], CELL_SCHEMA)
    kept = sorted(r.row_key for r in C.drop_malformed_keys(df).collect())
    assert kept == sorted(["A|1", "A|1|", "|1"])
    parsed = {r.row_key: (r.ric, r.epoch_s) for r in C.split_row_keys(df).collect()}
    assert parsed == {"A|1": ("A", 1), "A|1|": ("A", 1), "|1": ("", 1)}


def test_bad_time_fails(spark):
    df = spark.createDataFrame([("A|x", "TsData", "TRDPRC_1", 1, be(1.0))], CELL_SCHEMA)
    with pytest.raises(Exception, match="trade time"):
        C.split_row_keys(df).collect()


def test_decode_doubles(spark):
    vals = [bytes.fromhex("403b800000000000"), bytes.fromhex("bff8000000000000"), b"\x00\x00\x00\x01", None]
    df = spark.createDataFrame([(v,) for v in vals], "v BINARY")
    got = [r[0] for r in df.select(decode_be_double("v")).collect()]
    assert got == [27.5, -1.5, None, None]


def test_undecodable_winner_fails_but_loser_does_not(spark):
    rows = [
        ("A|1", "TsData", "TRDPRC_1", 1, b"\x00\x01"),  # superseded short value: never decoded
        ("A|1", "TsData", "TRDPRC_1", 2, be(3.0)),
    ]
    assert C.cells_to_ticks(spark.createDataFrame(rows, CELL_SCHEMA)).first().price == 3.0
    bad = spark.createDataFrame([("A|1", "TsData", "TRDPRC_1", 5, None)], CELL_SCHEMA)
    with pytest.raises(Exception, match="undecodable"):
        C.cells_to_ticks(bad).collect()


def test_newest_version_and_tie_break(spark):
    rows = [
        ("A|1", "TsData", "TRDPRC_1", 1, be(27.5)),
        ("A|1", "TsData", "TRDVOL_1", 1, be(100.0)),
        ("A|1", "TsData", "TRDPRC_1", 2, be(28.0)),
        ("B|1", "TsData", "TRDPRC_1", 3, None),
        ("B|1", "TsData", "TRDPRC_1", 3, be(1.0)),
        ("B|1", "TsData", "TRDPRC_1", 3, be(2.0)),
        ("B|1", "TsData", "TRDPRC_1", 3, be(2.0)),
    ]
    got = {r.row_key: (r.price, r.volume) for r in C.cells_to_ticks(spark.createDataFrame(rows, CELL_SCHEMA)).collect()}
    assert got == {"A|1": (28.0, 100.0), "B|1": (2.0, 0.0)}
    compacted = C.current_cells(spark.createDataFrame(rows, CELL_SCHEMA))
    assert compacted.count() == 3
    again = C.current_cells(compacted)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, compacted.collect()))


def test_bucket_floor(spark):
    df = spark.createDataFrame([(59,), (60,), (-1,)], "e BIGINT")
    assert [r[0] for r in df.select(floor_bucket("e", 60)).collect()] == [0, 60, -60]


def test_minute_bars_golden(spark):
    bars = T.bars_from_cells(tick_cells(spark), 60)
    lines = sorted(
        f"{r.ric}|{r.bar_s}\t{r.open},{r.high},{r.low},{r.close},{r.volume},{r.n_ticks}" for r in bars.collect()
    )
    assert lines == [
        "AAPL|1357137000\t550.0,551.0,550.0,551.0,30.0,2",
        "MSFT|1357137000\t27.5,28.0,27.0,27.25,350.0,4",
        "MSFT|1357137060\t27.75,27.75,27.75,27.75,10.0,1",
        "MSFT|1357223400\t29.0,29.5,29.0,29.5,10.0,2",
        "ORCL|1357137000\t34.0,34.25,34.0,34.25,3.0,2",
        "ORCL|1359815400\t36.0,36.0,36.0,36.0,3.0,1",
    ]


def test_price_deltas_golden_in_any_partitioning(spark):
    want = {
        "MSFT|1357137020": 0.5,
        "MSFT|1357137040": -1.0,
        "MSFT|1357137059": 0.25,
        "MSFT|1357137060": 0.5,
        "MSFT|1357223401": 0.5,
        "ORCL|1357137030": 0.25,
    }
    for parts in (1, 7):
        cells = tick_cells(spark).repartition(parts)
        seq = T.sequenced_prices(cells, "UTC", start_row="MSFT")
        assert {r.row_key: r.delta for r in T.deltas_of(seq).collect()} == want


def test_session_starts_one_per_day(spark):
    seq = T.sequenced_prices(tick_cells(spark), "UTC")
    starts = sorted(r.row_key for r in seq.filter("is_session_start").collect())
    assert starts == ["AAPL|1357137005", "MSFT|1357137000", "MSFT|1357223400", "ORCL|1357137000", "ORCL|1359815400"]


def test_close_is_latest_time_not_arrival(spark):
    ticks = [("A", 0, 1.0, 1.0), ("A", 20, 3.0, 1.0), ("A", 10, 2.0, 1.0)]
    bar = T.bars_from_cells(tick_cells(spark, ticks), 60).first()
    assert (bar.open, bar.close) == (1.0, 3.0)


def test_volume_only_row_is_a_zero_price_trade(spark):
    rows = [("A|5", "TsData", "TRDPRC_1", 1, be(27.5)), ("A|7", "TsData", "TRDVOL_1", 1, be(3.0))]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    bar = T.bars_from_cells(cells, 60).first()
    assert (bar.low, bar.close, bar.n_ticks) == (0.0, 0.0, 2)
    priced = T.bars_from_cells(cells, 60, fill=None, require_price=True).first()
    assert (priced.low, priced.close, priced.n_ticks, priced.volume) == (27.5, 27.5, 1, None)
    seq = T.sequenced_prices(cells, "UTC")
    assert [r.row_key for r in seq.collect()] == ["A|5"]


def test_nan_is_ignored_by_high_and_low(spark):
    ticks = [("A", 0, 1.0, 1.0), ("A", 1, float("nan"), 1.0), ("A", 2, 2.0, 1.0)]
    bar = T.bars_from_cells(tick_cells(spark, ticks), 60).first()
    assert (bar.high, bar.low) == (2.0, 1.0)


def test_same_second_ties_go_by_row_key_bytes(spark):
    rows = [
        ("A|07", "TsData", "TRDPRC_1", 1, be(2.0)),
        ("A|7", "TsData", "TRDPRC_1", 1, be(3.0)),
        ("A|+7", "TsData", "TRDPRC_1", 1, be(1.0)),
    ]
    bar = T.bars_from_cells(spark.createDataFrame(rows, CELL_SCHEMA), 60).first()
    assert (bar.open, bar.close, bar.n_ticks) == (1.0, 3.0, 3)


def test_double_text_is_shortest_round_trip(spark):
    vals = [10.0, 27.5, 1e7, 0.001, 0.0001, float("nan"), -0.0, 1e23, 123456.789]
    df = spark.createDataFrame([(v,) for v in vals], "x DOUBLE")
    got = [r[0] for r in df.select(java_double_string("x")).collect()]
    assert got == ["10.0", "27.5", "1.0E7", "0.001", "1.0E-4", "NaN", "-0.0", "1.0E23", "123456.789"]


def test_save_modes(spark):
    from tessera.sources.store import scratch_path

    path = scratch_path(spark, "save-modes")
    df = spark.createDataFrame([(1,), (2,)], "x INT")
    df.write.mode("errorifexists").parquet(path)
    df.filter("x = 2").write.mode("overwrite").parquet(path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [2]
    with pytest.raises(AnalysisException):
        df.write.mode("errorifexists").parquet(path)
    assert [r.x for r in spark.read.parquet(path).collect()] == [2]


def test_failures_survive_column_pruning(spark):
    bad_cell = spark.createDataFrame([("A|1", "TsData", "TRDPRC_1", 5, None)], CELL_SCHEMA)
    with pytest.raises(Exception, match="undecodable"):
        T.bars_from_cells(bad_cell, 60).count()
    seq = T.sequenced_prices(bad_cell, "UTC")
    with pytest.raises(Exception, match="undecodable"):
        seq.select("row_key", "is_session_start").count()
    bad_time = spark.createDataFrame([("A|1x", "TsData", "TRDPRC_1", 5, be(1.0))], CELL_SCHEMA)
    with pytest.raises(Exception, match="trade time"):
        C.split_row_keys(bad_time).select("row_key").count()
    bad_cited = X.drop_header_rows(edges(spark, ["101,7", "102,x"]))
    with pytest.raises(Exception, match="cited number"):
        X.cast_values_to_int(bad_cited).select("key").count()
