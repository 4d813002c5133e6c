"""Line breaks in numbers and lines, NULL and non-finite volumes, files without lines; all rows are made up."""

from __future__ import annotations

import math
import struct

import pytest
from pyspark.sql import functions as F

from tessera.functions.numbers import is_signed_int
from tessera.operators.cells import MARKET_FAMILY, PRICE, VOLUME
from tessera.plans import maintenance
from tessera.sources.text import bar_lines, read_text_lines

CELLS = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value BINARY"


def test_line_breaks_are_no_part_of_a_number(spark):
    texts = spark.createDataFrame([("7",), ("7\n",), ("7\r",), ("\n7",), ("-07",)], "t string")
    assert [r[0] for r in texts.select(is_signed_int("t")).collect()] == [True, False, False, False, True]


def test_carriage_return_stays_in_a_line(spark, tmp_path):
    (tmp_path / "lines.txt").write_bytes(b"a\rb\nc\r\n")
    assert [r.line for r in read_text_lines(spark, str(tmp_path), line_sep="\n").collect()] == ["a\rb", "c\r"]
    assert [r.line for r in read_text_lines(spark, str(tmp_path)).collect()] == ["a", "b", "c"]


def test_bar_without_volume_keeps_six_fields(spark):
    bars = spark.createDataFrame([("A", 60, 1.0, 2.0, 0.5, 1.5, None, 3)], "ric string, bar_s bigint, open double, high double, low double, close double, volume double, n_ticks bigint")
    assert bar_lines(bars).first().value == "A|60\t1.0,2.0,0.5,1.5,,3"


def cells(spark, volumes: list[float], version: int):
    rows = []
    for i, v in enumerate(volumes):
        rows += [(f"A|{60 * i}", MARKET_FAMILY, PRICE, version, struct.pack(">d", 1.0)), (f"A|{60 * i}", MARKET_FAMILY, VOLUME, version, struct.pack(">d", v))]
    return spark.createDataFrame(rows, CELLS)


def test_revisions_of_odd_volumes(spark):
    before = cells(spark, [5.0, math.inf, math.nan, 5.0, math.inf], 1)
    batch = cells(spark, [math.nan, math.inf, math.nan, 5.0 + 1e-12, 5.0], 2)
    found = maintenance.bar_revisions(before, batch).select("bar_s", "kind").collect()
    assert sorted(map(tuple, found)) == [(0, "changed"), (240, "changed")]


def test_file_without_lines_is_refused(spark, tmp_path):
    lines = spark.createDataFrame([("a.txt", 0, "1,2")], "file string, byte_offset bigint, line string")
    with pytest.raises(ValueError):
        maintenance.incremental_citation_counts_job(spark, lines, ["a.txt", "b.txt"], str(tmp_path / "counts"))
    maintenance.incremental_citation_counts_job(spark, lines, ["a.txt"], str(tmp_path / "counts"))
    more = lines.union(spark.createDataFrame([("b.txt", 0, "3,2")], lines.schema))
    maintenance.incremental_citation_counts_job(spark, more, ["a.txt", "b.txt"], str(tmp_path / "counts"))
    assert maintenance.stored_counts(spark, str(tmp_path / "counts")).filter(F.col("cited") == 2).first().n_citations == 2
