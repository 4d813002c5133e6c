"""Bars, runs and price moves of small made-up trades against plain Python versions, and blocks of a hot patent."""

from __future__ import annotations

import re
import struct
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tessera.operators.activity import trading_bursts, volume_bars
from tessera.operators.citations import cocitation_pairs, cut_lines, inverted_index_blocks
from tessera.operators.ticks import trade_ticks

CELLS = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value BINARY"
DAY = 86_400


@pytest.fixture(scope="module")
def trades():
    """Made-up trades (ric, second, price, volume) around midnight, with odd prices and volumes."""
    rng = np.random.default_rng(11)
    odd = [float("nan"), float("inf"), -3.0, 0.0, 7.9, 25_000.0]
    rows = {}
    for _ in range(300):
        ric, second = str(rng.choice(["A", "B", "b", ""])), DAY + int(rng.integers(-900, 900))
        price = float(rng.choice([10.0, 10.01, 10.1, 10.2, 9.9, float("nan"), -1.0]))
        volume = float(rng.choice([*odd, *rng.integers(1, 4000, 6)]))
        rows[ric, second] = (price, volume)
    return [(*k, *v) for k, v in sorted(rows.items())]


@pytest.fixture(scope="module")
def cells(spark, trades):
    rows = []
    for ric, second, price, volume in trades:
        rows.append((f"{ric}|{second}", "TsData", "TRDPRC_1", 1, struct.pack(">d", price)))
        rows.append((f"{ric}|{second}", "TsData", "TRDVOL_1", 1, struct.pack(">d", volume)))
    return spark.createDataFrame(rows, CELLS).repartition(3)


def by_ric(trades, priced=False, daily=False):
    found = defaultdict(list)
    for ric, second, price, volume in trades:
        if not priced or 0 < price < float("inf"):
            found[(ric, second // DAY) if daily else ric].append((second, price, volume))
    return found


def test_volume_bars_close_by_volume(cells, trades):
    want = defaultdict(lambda: [0, 0])
    for ric, rows in by_ric(trades).items():
        total = 0
        for _, _, volume in rows:
            whole = int(volume) if 0 < volume < float("inf") else 0
            bar = want[ric, total // 5000]
            bar[0], bar[1], total = bar[0] + whole, bar[1] + 1, total + whole
    got = {(r.ric, r.bar_no): [r.volume, r.n_ticks] for r in volume_bars(cells, 5000).collect()}
    assert got == want


def test_bursts_end_after_a_pause(cells, trades):
    want = []
    for ric, rows in by_ric(trades).items():
        for i, (second, _, _) in enumerate(rows):
            if i and second - rows[i - 1][0] <= 20:
                want[-1][2:] = [second, want[-1][3] + 1]
            else:
                want.append([ric, second, second, 1])
    got = trading_bursts(trade_ticks(cells), gap_s=20).collect()
    assert sorted([r.ric, r.start_s, r.end_s, r.n_ticks] for r in got) == sorted(want)


def test_blocks_of_a_hot_patent(spark):
    keys = [f"k{i % 700}" for i in range(2000)] + ["same"] * 50 + ["", "é"]
    lines = [f"{k},hot" for k in keys] + ["a,rare", ",never"]
    edges = cut_lines(spark.createDataFrame([(x,) for x in lines], "line STRING"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keeps the hot patent in several partitions
    try:
        blocks = sorted(inverted_index_blocks(edges, block_size=16).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    hot = [b for b in blocks if b.cited == "hot"]
    assert [b.cited for b in blocks if b.cited != "hot"] == ["rare"]
    assert [b.block_no for b in hot] == list(range(len(hot))) and {b.n_citing for b in hot[:-1]} == {16}
    listed = [k for b in hot for k in b.citing_list.split(",")]
    assert listed == sorted(filter(None, keys)) and Counter(listed)["same"] == 50
    assert all(b.citing_list.split(",")[0] == b.first_citing and b.citing_list.split(",")[-1] == b.last_citing for b in hot)


def test_cocited_pairs_travel_as_lists(spark):
    """Made-up citations with a hub and repeated lines; tasks exchange items with lists, never single pairs."""
    cited = {f"k{i}": {1, 50 - i % 5, 2 + i % 7, 9 + i % 3} for i in range(40)} | {"alone": {1}}
    lines = [f"{k},{v}" for k, vs in cited.items() for v in vs] * 2
    pairs = cocitation_pairs(cut_lines(spark.createDataFrame([(x,) for x in lines], "line STRING")), min_count=3)
    want = Counter(pair for vs in cited.values() for pair in combinations(sorted(vs), 2))
    assert {(r.cited_a, r.cited_b): r.n_citing for r in pairs.collect()} == {p: n for p, n in want.items() if n >= 3}
    exchanged = re.findall(r"hashpartitioning\(([^)]*), \d+\)", pairs._jdf.queryExecution().executedPlan().toString())
    assert exchanged and not [e for e in exchanged if "," in e and "key" not in e]
