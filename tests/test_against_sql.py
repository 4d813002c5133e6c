"""Every query that SQL can state gives the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tessera.plans import citations, citations_sql, maintenance, markets, markets_sql

from comparison import assert_same_rows, duck_rows

CASES = [
    (markets.minute_bars, markets_sql.MINUTE_BARS_SQL),
    (markets.vwap_bars, markets_sql.VWAP_BARS_SQL),
    (markets.quote_spreads, markets_sql.QUOTE_SPREADS_SQL),
    (markets.trades_with_quotes, markets_sql.TRADES_WITH_QUOTES_SQL),
    (markets.trading_costs, markets_sql.TRADING_COSTS_SQL),
    (markets.quarantined_trades, markets_sql.QUARANTINED_TRADES_SQL),
    (markets.return_correlations, markets_sql.RETURN_CORRELATIONS_SQL),
    (markets.overlap_covariance, markets_sql.OVERLAP_COVARIANCE_SQL),
    (markets.price_dips, markets_sql.PRICE_DIPS_SQL),
    (markets.volume_bars, markets_sql.VOLUME_BARS_SQL),
    (markets.quiet_instruments, markets_sql.QUIET_INSTRUMENTS_SQL),
    (markets.trading_bursts, markets_sql.TRADING_BURSTS_SQL),
    (markets.hour_bars, markets_sql.HOUR_BARS_SQL),
    (markets.day_bars, markets_sql.DAY_BARS_SQL),
    (markets.start_row_minute_bars, markets_sql.START_ROW_MINUTE_BARS_SQL),
    (markets.priced_minute_bars, markets_sql.PRICED_MINUTE_BARS_SQL),
    (markets.bucket_ticks, markets_sql.BUCKETED_TICKS_SQL),
    (markets.price_deltas, markets_sql.PRICE_DELTAS_SQL),
    (markets.all_price_deltas, markets_sql.ALL_PRICE_DELTAS_SQL),
    (markets.new_york_price_deltas, markets_sql.NEW_YORK_PRICE_DELTAS_SQL),
    (markets.session_starts, markets_sql.SESSION_STARTS_SQL),
    (markets.bar_close_changes, markets_sql.BAR_CLOSE_CHANGES_SQL),
    (markets.instrument_summary, markets_sql.INSTRUMENT_SUMMARY_SQL),
    (markets.cells_to_ticks, markets_sql.CELLS_TO_TICKS_SQL),
    (markets.scan_cells, markets_sql.SCAN_CELLS_SQL),
    (markets.scan_key_range, markets_sql.SCAN_KEY_RANGE_SQL),
    (markets.drop_malformed_keys, markets_sql.WELL_FORMED_CELLS_SQL),
    (markets.split_row_keys, markets_sql.SPLIT_ROW_KEYS_SQL),
    (markets.late_writes_by_day, markets_sql.LATE_WRITES_BY_DAY_SQL),
    (markets.corrected_trades, markets_sql.CORRECTED_TRADES_SQL),
    (markets.sink_null, markets_sql.BAR_COUNT_SQL),
    (markets.decode_cell_values, markets_sql.DECODED_CELLS_SQL),
    (citations.two_hop_citers, citations_sql.TWO_HOP_CITERS_SQL),
    (citations.citation_gaps_by_year, citations_sql.CITATION_GAPS_BY_YEAR_SQL),
    (citations.patent_indicators, citations_sql.PATENT_INDICATORS_SQL),
    (citations.technology_flows, citations_sql.TECHNOLOGY_FLOWS_SQL),
    (citations.citation_gap_histogram, citations_sql.CITATION_GAP_HISTOGRAM_SQL),
    (maintenance.compacted_cells, markets_sql.COMPACTED_CELLS_SQL),
    (maintenance.merged_late_cells, markets_sql.MERGED_CELLS_SQL),
    (maintenance.upserted_minute_bars, markets_sql.MERGED_MINUTE_BARS_SQL),
    (maintenance.late_bar_revisions, markets_sql.BAR_REVISIONS_SQL),
    (maintenance.quarantined_cell_rows, markets_sql.CELL_PROBLEMS_SQL),
    (maintenance.quarantined_citation_lines, citations_sql.LINE_PROBLEMS_SQL),
    (citations.user_map_reduce_job, citations_sql.CITATION_COUNTS_SQL),
    (citations.map_records, citations_sql.REVERSED_EDGES_SQL),
    (citations.reduce_groups, citations_sql.LINES_AND_KEYS_PER_VALUE_SQL),
    (citations.pipe_command, citations_sql.COUNT_LINES_SQL),
    (citations.scan_kv_text, citations_sql.SCANNED_KV_TEXT_SQL),
    (citations.swap_key_value, citations_sql.SWAPPED_EDGES_SQL),
    (citations.drop_header_rows, citations_sql.HEADERLESS_EDGES_SQL),
    (citations.cast_values_to_int, citations_sql.TYPED_EDGES_SQL),
    (citations.citation_counts, citations_sql.CITATION_COUNTS_SQL),
    (citations.citation_histogram, citations_sql.CITATION_HISTOGRAM_SQL),
    (citations.citing_counts, citations_sql.CITING_COUNTS_SQL),
    (citations.citing_histogram, citations_sql.CITING_HISTOGRAM_SQL),
    (citations.distinct_citation_counts, citations_sql.DISTINCT_CITATION_COUNTS_SQL),
    (citations.duplicate_edges, citations_sql.DUPLICATE_EDGES_SQL),
    (citations.approx_heavy_cited, citations_sql.HEAVY_CITED_SQL),
    (citations.inverted_index, citations_sql.INVERTED_INDEX_SQL),
    (citations.inverted_index_blocks, citations_sql.INVERTED_INDEX_BLOCKS_SQL),
    (citations.cocitation_pairs, citations_sql.COCITATION_PAIRS_SQL),
    (citations.citation_ranking, citations_sql.CITATION_RANKING_SQL),
    (citations.top_cited, citations_sql.TOP_CITED_SQL),
    (citations.sort_by_key, citations_sql.COUNTS_BY_KEY_SQL),
    (citations.rank_counts, citations_sql.RANKED_COUNT_LINES_SQL),
    (citations.sink_kv_text, citations_sql.CITATION_LINES_TEXT_SQL),
    (citations.sink_save_mode, citations_sql.RESAVED_COUNTS_SQL),
]


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), duck_rows(sf001, sql))


ZONE_SENSITIVE = [
    (markets.new_york_price_deltas, markets_sql.NEW_YORK_PRICE_DELTAS_SQL),
    (markets.session_starts, markets_sql.SESSION_STARTS_SQL),
    (markets.late_writes_by_day, markets_sql.LATE_WRITES_BY_DAY_SQL),
    (markets.day_bars, markets_sql.DAY_BARS_SQL),
    (markets.bar_close_changes, markets_sql.BAR_CLOSE_CHANGES_SQL),
]


@pytest.mark.parametrize("zone", ["America/Los_Angeles", "Asia/Kolkata"])
def test_results_do_not_depend_on_the_session_zone(spark, sf001, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for query, sql in ZONE_SENSITIVE:
            assert_same_rows(query(spark, sf001), duck_rows(sf001, sql))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


ANSI_SENSITIVE = [
    (citations.cast_values_to_int, citations_sql.TYPED_EDGES_SQL),
    (citations.citation_counts, citations_sql.CITATION_COUNTS_SQL),
    (markets.split_row_keys, markets_sql.SPLIT_ROW_KEYS_SQL),
    (markets.minute_bars, markets_sql.MINUTE_BARS_SQL),
    (markets.price_deltas, markets_sql.PRICE_DELTAS_SQL),
    (citations.citation_ranking, citations_sql.CITATION_RANKING_SQL),
]


def test_results_do_not_depend_on_ansi_mode(spark, sf001):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for query, sql in ANSI_SENSITIVE:
            assert_same_rows(query(spark, sf001), duck_rows(sf001, sql))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
