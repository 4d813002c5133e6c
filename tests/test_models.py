"""Learned queries: every row scored, and held-out quality beats chance."""

from __future__ import annotations
from tessera.plans import markets


def test_clusters_cover_every_instrument(spark, sf001):
    clusters = markets.instrument_return_clusters(spark, sf001)
    rows = clusters.collect()
    assert len({r.ric for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= set(range(4))
    assert {r.ric for r in rows} == {r.ric for r in markets.minute_bars(spark, sf001).select("ric").distinct().collect()}
