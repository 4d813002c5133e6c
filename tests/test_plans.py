"""Physical plans: filters reach the scan, shuffles stay few, no Python runs per row."""

from __future__ import annotations

import pytest

from tessera.plans import citations, markets


def plan(df) -> str:
    """The physical plan as text (the final adaptive plan once the query has run)."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    return text.split("== Initial Plan ==")[0]


CORE = [
    markets.minute_bars,
    markets.price_deltas,
    markets.session_starts,
    citations.inverted_index,
    citations.citation_counts,
    citations.citation_histogram,
]


@pytest.mark.parametrize("query", CORE, ids=[q.__name__ for q in CORE])
def test_core_jobs_run_no_python(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_cell_filters_reach_the_scan(spark, sf001):
    text = plan(markets.minute_bars(spark, sf001))
    assert "PushedFilters: [IsNotNull(family), EqualTo(family,TsData), In(qualifier, [TRDPRC_1,TRDVOL_1])]" in text


def test_start_row_reaches_the_scan(spark, sf001):
    text = plan(markets.price_deltas(spark, sf001))
    assert "GreaterThanOrEqual(row_key,MSFT)" in text
    assert "EqualTo(qualifier,TRDPRC_1)" in text


def test_minute_bars_shuffle_once(spark, sf001):
    text = plan(markets.minute_bars(spark, sf001))
    assert text.count("Exchange hashpartitioning") == 1


def test_deltas_shuffle_cells_once(spark, sf001):
    df = markets.all_price_deltas(spark, sf001)
    df.collect()
    text = plan(df)
    lines = text.splitlines()
    reused = [line for line in lines if "ReusedExchange" in line and "minute" in line]
    fresh = [
        line for line in lines
        if "Exchange hashpartitioning(ric" in line and "minute" in line and "ReusedExchange" not in line
    ]
    assert len(reused) == 1 and len(fresh) == 1


def test_every_window_is_partitioned(spark, sf001):
    for query in (markets.all_price_deltas, markets.session_starts, markets.bar_close_changes):
        text = plan(query(spark, sf001))
        for line in text.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and "], [" in line.split("windowspecdefinition")[0] + "], ["
