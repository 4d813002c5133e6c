"""Approximate and sampling queries checked against exact answers within their stated bounds."""

from __future__ import annotations

import math

import pytest

from tessera.plans import citations, markets

from comparison import duck_rows

EDGES = """
WITH e AS (
  SELECT CASE WHEN strpos(line, ',') > 0 THEN substr(line, 1, strpos(line, ',') - 1) ELSE line END AS key,
         CASE WHEN strpos(line, ',') > 0 THEN substr(line, strpos(line, ',') + 1) ELSE '' END AS value
  FROM cite_lines)
SELECT key, CAST(value AS INTEGER) AS cited FROM e WHERE NOT contains(key, 'CITING')"""


def test_distinct_citers_within_five_percent(spark, sf001):
    exact = dict(duck_rows(sf001, f"SELECT cited, count(DISTINCT key) FROM ({EDGES}) GROUP BY 1"))
    got = {r.cited: r.est_citing for r in citations.approx_distinct_citers(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in exact.items())


def test_heavy_cited_bounds(spark, sf001):
    counts = dict(duck_rows(sf001, f"SELECT cited, count(*) FROM ({EDGES}) GROUP BY 1"))
    total = sum(counts.values())
    got = {r.cited: r.est_count for r in citations.approx_heavy_cited(spark, sf001).collect()}
    assert {c for c, n in counts.items() if n >= 0.001 * total} <= set(got)
    assert not any(counts[c] < 0.0009 * total for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.0001 * total for c in got)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_price_quantiles_positions(spark, data_root, scale):
    sf001 = f"{data_root}/{scale}"
    prices = {}
    rows = duck_rows(
        sf001,
        """WITH t AS (SELECT * FROM (
        SELECT row_key, string_split(regexp_replace(row_key, '\\|+$', ''), '|') AS p,
               max(struct_pack(v := version, n := value IS NOT NULL, b := value)).b AS value
        FROM tas_cells WHERE family = 'TsData' AND qualifier = 'TRDPRC_1' GROUP BY row_key) WHERE len(p) = 2)
        SELECT p[1], CAST(p[2] AS BIGINT), value FROM t""",
    )
    import struct

    for ric, epoch, value in rows:
        x = struct.unpack(">d", value)[0]
        if not math.isnan(x):
            prices.setdefault((ric, epoch // 86400), []).append(x)
    got = markets.approx_price_quantiles(spark, sf001).collect()
    assert len(got) == len(prices)
    for r in got:
        xs = sorted(prices[(r.ric, (r.day.toordinal() - 719163))])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_sample_keeps_a_share_of_whole_lines(spark, sf001):
    all_rows = citations.scan_kv_text(spark, sf001)
    sample = citations.sample_edges(spark, sf001)
    n_all, n_sample = all_rows.count(), sample.count()
    assert abs(n_sample - 0.1 * n_all) < 5 * math.sqrt(n_all * 0.1 * 0.9)
    assert sample.subtract(all_rows).count() == 0
    assert sorted(sample.collect()) == sorted(citations.sample_edges(spark, sf001).collect())
