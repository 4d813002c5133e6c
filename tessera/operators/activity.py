"""Bars and runs of trades that follow the market's activity instead of the clock.

A running total over an instrument's whole history is put together from three
levels: days of the instrument, minutes of the day, trades of the minute. No
window holds more than one of them, however busy the instrument is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import floor_bucket, utc_date
from tessera.operators.cells import PRICE, VOLUME, market_cells, pivot_ticks, with_trade_key
from tessera.operators.ticks import TICK_ORDER, bar_measures

_MINUTE = ["ric", "day", "minute"]


def volume_bars(cells: DataFrame, bar_volume: int = 10_000) -> DataFrame:
    """Open/high/low/close/volume bars that close after every ``bar_volume`` traded.

    ``bar_no`` is the volume of all the instrument's earlier trades divided by
    ``bar_volume``, rounded down, so one large trade can skip numbers. Volumes
    count without their fraction; NaN, infinite and negative ones count as 0. An
    absent price or volume is 0.0. Volumes beyond 64 bits fail the job.
    """
    keyed = with_trade_key(market_cells(cells, [PRICE, VOLUME]))
    keyed = keyed.withColumn("day", utc_date("epoch_s")).withColumn("minute", floor_bucket("epoch_s", 60))
    ticks = pivot_ticks(keyed.repartition(*_MINUTE), group_cols=[*_MINUTE, "epoch_s"])
    counts = (F.col("volume") > 0) & (F.col("volume") < float("inf"))
    ticks = ticks.withColumn("volume", F.when(counts, F.col("volume").cast("bigint")).otherwise(0))

    def earlier(column: str, *within: str, order: tuple[str, ...]):
        rows = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(column).over(rows), F.lit(0))

    minutes = ticks.groupBy(*_MINUTE).agg(F.sum("volume").alias("_minute"))
    days = minutes.groupBy("ric", "day").agg(F.sum("_minute").alias("_day"))
    days = days.select("ric", "day", earlier("_day", "ric", order=("day",)).alias("_days_before"))
    minutes = minutes.withColumn("_minutes_before", earlier("_minute", "ric", "day", order=("minute",))).join(days, ["ric", "day"])
    minutes = minutes.select(*_MINUTE, (F.col("_days_before") + F.col("_minutes_before")).alias("_before"))
    placed = ticks.withColumn("_within", earlier("volume", *_MINUTE, order=TICK_ORDER)).join(minutes, _MINUTE)
    placed = placed.withColumn("bar_no", F.expr(f"(_before + _within) div {int(bar_volume)}"))
    return placed.groupBy("ric", "bar_no").agg(F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s"), *bar_measures())


def trading_bursts(ticks: DataFrame, gap_s: int = 60) -> DataFrame:
    """Longest runs of an instrument's trades with pauses of at most ``gap_s`` seconds: time, trades and volume.

    Trades in one bucket of ``gap_s`` + 1 seconds always belong together, so
    they are summed up before the shuffle, and an instrument's window has one
    row per bucket. Midnight ends no run, and a single trade can be one.
    """
    together = ticks.groupBy("ric", floor_bucket("epoch_s", gap_s + 1).alias("_bucket")).agg(
        F.min("epoch_s").alias("_from"), F.max("epoch_s").alias("_to"), F.count(F.lit(1)).alias("_n"), F.sum("volume").alias("_volume")
    )
    order = Window.partitionBy("ric").orderBy("_bucket")
    paused = F.coalesce(F.col("_from") - F.lag("_to").over(order) > gap_s, F.lit(True))
    runs = together.withColumn("_paused", paused.cast("bigint")).withColumn("_run", F.sum("_paused").over(order))
    return runs.groupBy("ric", "_run").agg(
        F.min("_from").alias("start_s"), F.max("_to").alias("end_s"), F.sum("_n").alias("n_ticks"), F.sum("_volume").alias("volume")
    ).drop("_run")


def traded_minutes(cells: DataFrame) -> DataFrame:
    """(ric, minute, first_s, last_s): the first and last second in which an instrument traded, per minute.

    A trade is a row key with a price or volume cell, whatever its value.
    """
    trades = with_trade_key(market_cells(cells))
    return trades.groupBy("ric", floor_bucket("epoch_s", 60).alias("minute")).agg(F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s"))


def quiet_spells(minutes: DataFrame, min_idle: int = 30) -> DataFrame:
    """(ric, quiet_from_s, resumed_s, idle_minutes): pauses of an instrument while its market went on.

    ``minutes`` is what :func:`traded_minutes` returns, several rows per minute
    allowed. A market is the part of the instrument code after its last '.'.
    ``idle_minutes`` counts the minutes inside the pause in which anything on the
    market traded; pauses with ``min_idle`` (1 or more) of them are returned.
    ``resumed_s`` is NULL while the pause lasts. Windows hold one row per minute
    of an instrument or market, never single trades.
    """
    market = F.when(F.contains("ric", F.lit(".")), F.substring_index("ric", ".", -1)).otherwise("")
    minutes = minutes.groupBy("ric", "minute").agg(F.min("first_s").alias("first_s"), F.max("last_s").alias("last_s"))
    minutes = minutes.withColumn("market", market)
    whole = Window.partitionBy("market")
    active = minutes.select("market", "minute").distinct()
    active = active.select("*", F.row_number().over(whole.orderBy("minute")).alias("nth"), F.count(F.lit(1)).over(whole).alias("n_active"))
    following = Window.partitionBy("ric").orderBy("minute")
    until = F.coalesce(F.lead("nth").over(following) - 1, F.col("n_active"))
    pauses = minutes.join(active, ["market", "minute"]).select(
        "ric", F.col("last_s").alias("quiet_from_s"), F.lead("first_s").over(following).alias("resumed_s"), (until - F.col("nth")).alias("idle_minutes")
    )
    return pauses.filter(F.col("idle_minutes") >= min_idle)
