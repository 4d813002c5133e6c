"""Whole jobs from files on disk to files on disk: bytes written, save modes, failures.

Input files are written by the tests from made-up rows.
"""

from __future__ import annotations

import glob
import os
import subprocess
import sys

import pytest

from tessera.__main__ import run
from tessera.plans import citations
from tessera.sources.store import current_text_path, read_table, scratch_path

from test_golden import CELL_SCHEMA, CITATION_LINES, be, tick_cells


def local(path: str) -> str:
    return path.removeprefix("file:")


def write_text(spark, name: str, lines: list[str]) -> str:
    folder = local(scratch_path(spark, name))
    os.makedirs(folder)
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    return folder


def read_lines(folder: str) -> list[str]:
    out = []
    for f in sorted(glob.glob(os.path.join(local(folder), "part-*"))):
        with open(f, encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_citation_counts_job_refuses_existing_output(spark):
    inputs = write_text(spark, "cites", CITATION_LINES)
    out = local(scratch_path(spark, "counts"))
    run(["citation-counts", inputs, out], spark)
    assert sorted(read_lines(out)) == sorted(["7\t3", "8\t2", "9\t1", "10\t2"])
    with pytest.raises(Exception):
        run(["citation-counts", inputs, out], spark)
    assert sorted(read_lines(out)) == sorted(["7\t3", "8\t2", "9\t1", "10\t2"])


def test_histogram_and_index_jobs(spark):
    inputs = write_text(spark, "cites", CITATION_LINES)
    hist, index = local(scratch_path(spark, "hist")), local(scratch_path(spark, "index"))
    run(["citation-histogram", inputs, hist], spark)
    run(["inverted-index", inputs, index], spark)
    assert sorted(read_lines(hist)) == ["1\t1", "2\t2", "3\t1"]
    assert sorted(read_lines(index)) == sorted(['"CITED"\t"CITING"', "10\t104,104", "7\t101,102,103", "8\t101,102", "9\t103"])


def test_rank_counts_job_orders_all_part_files(spark):
    # Made-up count lines spread over two part files, with ties and non-ASCII keys.
    folder = local(scratch_path(spark, "term-counts"))
    os.makedirs(folder)
    with open(os.path.join(folder, "part-00000"), "w", encoding="utf-8") as fh:
        fh.write("alpha\t3\nbeta gamma\t10\n")
    with open(os.path.join(folder, "part-00001"), "w", encoding="utf-8") as fh:
        fh.write("øre\t3\n日本\t1\nZeta\t3\n")
    out = local(scratch_path(spark, "ranked"))
    run(["rank-counts", folder, out], spark)
    assert read_lines(out) == ["beta gamma\t10", "øre\t3", "alpha\t3", "Zeta\t3", "日本\t1"]


def test_rank_counts_job_fails_on_a_line_without_tab(spark):
    folder = write_text(spark, "bad-counts", ["alpha\t3", "no tab here"])
    with pytest.raises(Exception, match="no tab"):
        run(["rank-counts", folder, local(scratch_path(spark, "ranked"))], spark)


def test_minute_bars_job_writes_exact_text_and_replaces(spark):
    cells = local(scratch_path(spark, "cells"))
    tick_cells(spark).write.parquet(cells)
    out = local(scratch_path(spark, "bars"))
    run(["minute-bars", out, "--cells", cells], spark)
    first = current_text_path(spark, out)
    run(["minute-bars", out, "--cells", cells], spark)
    assert current_text_path(spark, out) != first
    assert sorted(read_lines(current_text_path(spark, out))) == [
        "AAPL|1357137000\t550.0,551.0,550.0,551.0,30.0,2",
        "MSFT|1357137000\t27.5,28.0,27.0,27.25,350.0,4",
        "MSFT|1357137060\t27.75,27.75,27.75,27.75,10.0,1",
        "MSFT|1357223400\t29.0,29.5,29.0,29.5,10.0,2",
        "ORCL|1357137000\t34.0,34.25,34.0,34.25,3.0,2",
        "ORCL|1359815400\t36.0,36.0,36.0,36.0,3.0,1",
    ]


def test_price_deltas_job_text(spark):
    cells = local(scratch_path(spark, "cells"))
    tick_cells(spark).write.parquet(cells)
    out = local(scratch_path(spark, "deltas"))
    run(["price-deltas", out, "--cells", cells], spark)
    assert sorted(read_lines(current_text_path(spark, out))) == sorted(
        ["MSFT|1357137020\t0.5", "MSFT|1357137040\t-1.0", "MSFT|1357137059\t0.25",
         "MSFT|1357137060\t0.5", "MSFT|1357223401\t0.5", "ORCL|1357137030\t0.25"]
    )


def test_compaction_is_idempotent_and_versioned(spark):
    cells = local(scratch_path(spark, "cells"))
    tick_cells(spark, version=1).unionByName(tick_cells(spark, version=2)).write.parquet(cells)
    table = local(scratch_path(spark, "table"))
    run(["compact-cells", cells, table], spark)
    first = sorted(map(tuple, read_table(spark, table).collect()))
    run(["compact-cells", table, table], spark)
    assert sorted(map(tuple, read_table(spark, table).collect())) == first
    assert len(first) == tick_cells(spark).count()
    assert {r[3] for r in first} == {2}


def test_a_failing_job_exits_non_zero(spark):
    # A made-up citation line whose cited field is not a number.
    inputs = write_text(spark, "bad-cites", ["101,7", "102,x7"])
    out = local(scratch_path(spark, "never"))
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    proc = subprocess.run(
        [sys.executable, "-m", "tessera", "citation-counts", inputs, out],
        env=env, capture_output=True, text=True, timeout=600,
    )
    assert proc.returncode != 0
    assert not os.path.exists(os.path.join(out, "_SUCCESS"))


def test_incremental_counts_count_each_file_once_and_survive_failures(spark):
    from tessera.plans.maintenance import incremental_citation_counts_job, stored_counts

    # Made-up citation files: two good ones and one with a bad cited field.
    rows = [
        ("f1", 0, '"CITING","CITED"'), ("f1", 17, "101,7"), ("f1", 23, "102,07"),
        ("f2", 0, "103,7"), ("f2", 6, "103,8"),
        ("f3", 0, "104,x"),
    ]
    lines = spark.createDataFrame(rows, "file STRING, byte_offset BIGINT, line STRING")
    state = scratch_path(spark, "incremental")
    incremental_citation_counts_job(spark, lines, ["f1"], state)
    incremental_citation_counts_job(spark, lines, ["f1", "f2"], state)
    incremental_citation_counts_job(spark, lines, ["f2"], state)
    assert dict(stored_counts(spark, state).collect()) == {7: 3, 8: 1}
    with pytest.raises(Exception, match="cited number"):
        incremental_citation_counts_job(spark, lines, ["f3"], state)
    assert dict(stored_counts(spark, state).collect()) == {7: 3, 8: 1}


def test_word_totals_job(spark):
    # Made-up count lines: repeated words, doubled spaces, a signed count and one without words.
    folder = write_text(spark, "term-counts", ["new york\t3", "york\t+04", "new  new\t-1", " \t9", "Øre\t5"])
    out = local(scratch_path(spark, "totals"))
    run(["word-totals", folder, out], spark)
    assert sorted(read_lines(out)) == ["new\t1", "york\t7", "Øre\t5"]
    with pytest.raises(Exception, match="already exists"):
        run(["word-totals", folder, out], spark)
    with pytest.raises(Exception, match="not a 64-bit integer"):
        run(["word-totals", write_text(spark, "bad-counts", ["york\t1.5"]), local(scratch_path(spark, "never"))], spark)


def test_clean_trades_job_keeps_every_trade_once(spark):
    from tessera.plans.markets import clean_trades_job

    # Made-up prices: one far off, one missing, one instrument with a single trade.
    prices = [("A|1", 10.0), ("A|2", 10.1), ("A|61", 99.0), ("A|62", 10.2), ("A|130", 0.0), ("B|1", 500.0)]
    rows = [(k, "TsData", "TRDPRC_1", 1, be(p)) for k, p in prices] + [("A|140", "TsData", "TRDVOL_1", 1, be(5.0))]
    cells, out = scratch_path(spark, "cells"), scratch_path(spark, "clean-trades")
    spark.createDataFrame(rows, CELL_SCHEMA).write.parquet(cells)
    assert dict(clean_trades_job(spark, cells, out).collect()) == {"ok": 4, "outlier": 1, "no_price": 2}
    bad = {r.row_key: (r.reason, r.typical) for r in read_table(spark, out, "quarantine").collect()}
    assert bad == {"A|61": ("outlier", 10.1), "A|130": ("no_price", None), "A|140": ("no_price", None)}
    assert {r.row_key for r in read_table(spark, out, "clean").collect()} == {"A|1", "A|2", "A|62", "B|1"}


def test_sort_by_key_job_writes_one_file_in_numeric_order(spark):
    inputs = write_text(spark, "cites", CITATION_LINES)
    out = local(scratch_path(spark, "by-key"))
    citations.sort_by_key_job(spark, inputs, out)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1
    assert read_lines(out) == ["7\t3", "8\t2", "9\t1", "10\t2"]


def test_citation_ranking_job_writes_lines_in_rank_order(spark):
    inputs = write_text(spark, "cites", CITATION_LINES)
    out = local(scratch_path(spark, "ranking"))
    citations.citation_ranking_job(spark, inputs, out)
    assert read_lines(out) == ["7\t3", "8\t2", "10\t2", "9\t1"]


def test_index_job_keeps_carriage_returns_in_their_line(spark):
    inputs = write_text(spark, "cites", ["2\rx,7", "3,7\r"])
    out = local(scratch_path(spark, "index"))
    citations.inverted_index_job(spark, inputs, out)
    written = b"".join(open(f, "rb").read() for f in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert sorted(written.split(b"\n")[:-1]) == [b"7\t2\rx", b"7\r\t3"]
