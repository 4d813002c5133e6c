"""Market-data jobs over a folder of tables holding ``tas_cells`` (and ``tas_late``).

Each ``(spark, tables)`` function reads the tables under the folder ``tables``
and returns a lazy DataFrame. The ``*_job`` functions run a whole job from a
cell source to an output path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numbers import java_double_string
from tessera.operators import activity as A
from tessera.operators import cells as C
from tessera.operators import ticks as T
from tessera.operators import trade_context as N
from tessera.sources.cells import read_cells
from tessera.sources.store import publish_text, publish_tables, read_table, scratch_path
from tessera.sources.text import bar_lines, kv_lines, read_kv_lines, write_bars_text

START_ROW = "MSFT"


def _cells(spark: SparkSession, tables: str, name: str = "tas_cells") -> DataFrame:
    return read_cells(spark, f"{tables}/{name}.parquet")


# ---------------------------------------------------------------- cell scans


def scan_cells(spark: SparkSession, tables: str) -> DataFrame:
    return C.scan_cells(_cells(spark, tables))


def scan_key_range(spark: SparkSession, tables: str) -> DataFrame:
    return C.scan_key_range(_cells(spark, tables), start_row=START_ROW)


def drop_malformed_keys(spark: SparkSession, tables: str) -> DataFrame:
    return C.drop_malformed_keys(_cells(spark, tables))


def split_row_keys(spark: SparkSession, tables: str) -> DataFrame:
    return C.split_row_keys(_cells(spark, tables))


def decode_cell_values(spark: SparkSession, tables: str) -> DataFrame:
    return C.decode_cell_values(_cells(spark, tables))


def cells_to_ticks(spark: SparkSession, tables: str) -> DataFrame:
    return C.cells_to_ticks(_cells(spark, tables))


def corrected_trades(spark: SparkSession, tables: str) -> DataFrame:
    return C.corrected_trades(_cells(spark, tables))


def late_writes_by_day(spark: SparkSession, tables: str) -> DataFrame:
    return C.late_writes_by_day(_cells(spark, tables))


# ---------------------------------------------------------------- ticks and bars


def bucket_ticks(spark: SparkSession, tables: str) -> DataFrame:
    ticks = T.trade_ticks(_cells(spark, tables))
    return T.bucket_ticks(ticks, 60).select("row_key", "ric", "epoch_s", "price", "volume", "bar_s", "bar_key")


def minute_bars(spark: SparkSession, tables: str) -> DataFrame:
    return T.bars_from_cells(_cells(spark, tables), 60)


def hour_bars(spark: SparkSession, tables: str) -> DataFrame:
    return T.bars_from_cells(_cells(spark, tables), 3600)


def day_bars(spark: SparkSession, tables: str) -> DataFrame:
    return T.bars_from_cells(_cells(spark, tables), 86400)


def start_row_minute_bars(spark: SparkSession, tables: str) -> DataFrame:
    return T.bars_from_cells(_cells(spark, tables), 60, start_row=START_ROW)


def priced_minute_bars(spark: SparkSession, tables: str) -> DataFrame:
    return T.bars_from_cells(_cells(spark, tables), 60, fill=None, require_price=True)


def vwap_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Minute bars with their volume-weighted average price."""
    return T.bars_from_cells(_cells(spark, tables), 60, vwap=True)


def quote_spreads(spark: SparkSession, tables: str) -> DataFrame:
    """Bid/ask spreads and last mid price per instrument and minute."""
    return T.quote_spreads(_cells(spark, tables), 60)


def session_starts(spark: SparkSession, tables: str) -> DataFrame:
    seq = T.sequenced_prices(_cells(spark, tables), "UTC")
    return seq.select("row_key", "ric", "epoch_s", "is_session_start")


def price_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """Deltas from start row 'MSFT' in UTC days, price column only."""
    return T.deltas_of(T.sequenced_prices(_cells(spark, tables), "UTC", start_row=START_ROW))


def all_price_deltas(spark: SparkSession, tables: str) -> DataFrame:
    return T.deltas_of(T.sequenced_prices(_cells(spark, tables), "UTC"))


def new_york_price_deltas(spark: SparkSession, tables: str) -> DataFrame:
    return T.deltas_of(T.sequenced_prices(_cells(spark, tables), "America/New_York", start_row=START_ROW))


def bar_close_changes(spark: SparkSession, tables: str) -> DataFrame:
    return T.bar_close_changes(minute_bars(spark, tables))


def instrument_summary(spark: SparkSession, tables: str) -> DataFrame:
    return T.instrument_summary(T.trade_ticks(_cells(spark, tables)))


def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    ticks = T.trade_ticks(_cells(spark, tables), fill=None, require_price=True)
    return T.approx_price_quantiles(ticks)


def trades_with_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Every trade with the quote in force before it."""
    return N.trades_with_quotes(_cells(spark, tables))


def trading_costs(spark: SparkSession, tables: str) -> DataFrame:
    """Spread paid and later move of the quotes per instrument and day."""
    return N.trading_costs(_cells(spark, tables))


def return_correlations(spark: SparkSession, tables: str) -> DataFrame:
    """Which instruments move together, by hourly returns."""
    return N.return_correlations(_cells(spark, tables))


def overlap_covariance(spark: SparkSession, tables: str) -> DataFrame:
    """Which instruments move together, by all trades whose times overlap."""
    return N.overlap_covariance(_cells(spark, tables))


def price_dips(spark: SparkSession, tables: str) -> DataFrame:
    """Sudden dips: prices that fall trade by trade and recover trade by trade."""
    return N.price_dips(_cells(spark, tables))


def volume_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Bars that close after every 10,000 traded."""
    return A.volume_bars(_cells(spark, tables))


def quiet_instruments(spark: SparkSession, tables: str) -> DataFrame:
    """Pauses of an instrument of 30 minutes or more in which its market traded."""
    return A.quiet_spells(A.traded_minutes(_cells(spark, tables)))


def trading_bursts(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of trades without a pause of more than a minute."""
    return A.trading_bursts(T.trade_ticks(_cells(spark, tables)))


# ---------------------------------------------------------------- sinks


def sink_null(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the full minute bars, discard them and report how many there were.

    One pass counts the bars and folds a hash of all their columns, so every
    column is computed with its failure rules while no bar is kept or written.
    """
    bars = minute_bars(spark, tables)
    n_rows, _ = bars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*bars.columns))).first()
    return spark.createDataFrame([(n_rows,)], "n_rows BIGINT")


def sink_bars_text(spark: SparkSession, tables: str) -> DataFrame:
    """Write hour bars as text lines to a fresh shared path and read them back."""
    path = scratch_path(spark, "hour-bars")
    write_bars_text(hour_bars(spark, tables), path)
    return read_kv_lines(spark, path)


# ---------------------------------------------------------------- whole jobs


def minute_bars_job(spark: SparkSession, cells: str, out: str, width_s: int = 60, sep: str = "\t") -> str:
    """Cell table in, 'ric|bar_s<TAB>open,high,low,close,volume,n_ticks' lines out.

    Reads only the price and volume columns with a declared schema. The
    lines become the newest committed version under ``out``, replacing
    earlier output for readers (see :func:`tessera.sources.store.current_text_path`)
    without deleting it. Any failing stage raises. Returns the folder written.
    """
    bars = T.bars_from_cells(read_cells(spark, cells), width_s)
    return publish_text(spark, bar_lines(bars, sep), out)


def price_deltas_job(spark: SparkSession, cells: str, out: str, start_row: str = START_ROW, tz: str = "UTC") -> str:
    """Cell table in, 'row_key<TAB>delta' lines out, from ``start_row``, price column only.

    The lines become the newest committed version under ``out``, replacing
    earlier output for readers without deleting it. Any failing stage raises.
    Returns the folder written.
    """
    seq = T.sequenced_prices(read_cells(spark, cells), tz, start_row=start_row)
    deltas = T.deltas_of(seq).select("row_key", java_double_string("delta").alias("delta"))
    return publish_text(spark, kv_lines(deltas, "row_key", "delta"), out)


def clean_trades_job(spark: SparkSession, cells: str, out: str) -> DataFrame:
    """Split trades into the tables ``clean`` and ``quarantine`` of the next version at ``out``.

    Clean trades have their price and volume, quarantined ones the typical
    price around them and a reason. Returns the number of trades per reason
    ('ok' for clean ones), counted in the written tables.
    """
    kept = scratch_path(spark, "screened-trades")
    N.screened_trades(read_cells(spark, cells)).write.parquet(kept)
    trades = spark.read.parquet(kept)
    passing = trades.filter("reason is null").select("row_key", "ric", "epoch_s", "price", "volume")
    failing = trades.filter("reason is not null").select("row_key", "ric", "epoch_s", "price", "typical", "reason")
    publish_tables(spark, {"clean": passing, "quarantine": failing}, out)
    ok = read_table(spark, out, "clean").select(F.lit("ok").alias("reason"))
    return ok.unionByName(read_table(spark, out, "quarantine").select("reason")).groupBy("reason").agg(F.count(F.lit(1)).alias("n_trades"))


def quarantined_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Trades without a usable price or far from their neighbours, with the reason."""
    out = scratch_path(spark, "clean-trades")
    clean_trades_job(spark, f"{tables}/tas_cells.parquet", out)
    return read_table(spark, out, "quarantine")


# ---------------------------------------------------------------- models


def next_bar_direction_model(spark: SparkSession, tables: str) -> DataFrame:
    """Every minute bar scored with the probability that the next bar closes higher."""
    from tessera.operators.models import next_bar_direction

    scored, _ = next_bar_direction(minute_bars(spark, tables))
    return scored


def instrument_return_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Instruments grouped by the intraday shape of their minute returns."""
    from tessera.operators.models import cluster_instruments

    return cluster_instruments(minute_bars(spark, tables))
