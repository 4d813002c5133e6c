"""Trade time-series operators: bars, session starts, price changes, summaries.

Ticks come from the cell table (see :mod:`tessera.operators.cells`) and are
ordered by ``(epoch_s, row_key)``: a second can hold several row keys that
spell the same time differently ('A|7', 'A|07', 'A|7|'), and the key bytes
settle their order.

Skew: one instrument may hold a large share of all trades, so no operator here
gathers a whole instrument, or a whole instrument-day, on one task. Minute
bars are clustered by (instrument, minute); wider bars aggregate map-side
first; sequences are computed per minute and stitched across minutes from a
per-minute table whose size per instrument-day is bounded by 1,440 rows;
per-day summaries and quantiles use mergeable partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import floor_bucket, local_date, utc_date
from tessera.operators.cells import PRICE, VOLUME, market_cells, pivot_ticks, with_trade_key

TICK_ORDER = ("epoch_s", "row_key")


def _order() -> Column:
    return F.struct(*[F.col(c) for c in TICK_ORDER])


def trade_ticks(
    cells: DataFrame,
    fill: float | None = 0.0,
    price_only: bool = False,
    require_price: bool = False,
    start_row: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Typed trades (row_key, ric, epoch_s, price[, volume]) from a cell table.

    Malformed row keys are dropped; a bad time or an undecodable winning cell
    fails the job. ``price_only`` scans the price column alone, so rows that
    hold only a volume are invisible, as in a price-only store scan.
    """
    quals = [PRICE] if price_only else [PRICE, VOLUME]
    keyed = with_trade_key(market_cells(cells, quals, start_row=start_row))
    return pivot_ticks(
        keyed,
        group_cols=["ric", "epoch_s"],
        volume=None if price_only else VOLUME,
        fill=fill,
        require_price=require_price,
        strict=strict,
    )


def bucket_ticks(ticks: DataFrame, width_s: int = 60) -> DataFrame:
    """Add ``bar_s`` (epoch_s floored to ``width_s``) and ``bar_key`` 'ric|bar_s'."""
    bar_s = floor_bucket("epoch_s", width_s)
    return ticks.withColumn("bar_s", bar_s).withColumn(
        "bar_key", F.concat(F.col("ric"), F.lit("|"), F.col("bar_s").cast("string"))
    )


def _nan_aware(agg, price: Column) -> Column:
    """max/min that ignore NaN unless every price is NaN."""
    return F.coalesce(agg(F.when(~F.isnan(price), price)), agg(price))


def bar_measures(price: str = "price", volume: str = "volume", vwap: bool = False) -> list[Column]:
    """Open, high, low, close, volume and trade count; with ``vwap`` also the
    volume-weighted average price (NULL when the bar's volume is zero)."""
    p = F.col(price)
    extra = []
    if vwap:
        v = F.col(volume)
        total = F.sum(v)
        extra.append((F.sum(p * v) / F.when(total != 0, total)).alias("vwap"))
    return [
        F.min_by(p, _order()).alias("open"),
        _nan_aware(F.max, p).alias("high"),
        _nan_aware(F.min, p).alias("low"),
        F.max_by(p, _order()).alias("close"),
        F.sum(volume).cast("double").alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
        *extra,
    ]


def ohlcv_bars(ticks: DataFrame, width_s: int = 60) -> DataFrame:
    """Open/high/low/close/volume/count per (ric, bar_s) of a tick table.

    ``ticks`` has row_key, ric, epoch_s, price and volume, as
    :func:`trade_ticks` returns them; the aggregate combines map-side.
    """
    return (
        ticks.withColumn("bar_s", floor_bucket("epoch_s", width_s))
        .groupBy("ric", "bar_s")
        .agg(*bar_measures())
    )


def bars_from_cells(
    cells: DataFrame,
    width_s: int = 60,
    fill: float | None = 0.0,
    require_price: bool = False,
    start_row: str | None = None,
    strict: bool = True,
    vwap: bool = False,
) -> DataFrame:
    """Bars straight from a cell table.

    Up to one minute wide, a bucket holds at most a minute of one
    instrument's trades, so cells are clustered once by (ric, bar_s):
    resolving versions, pivoting to trades and aggregating bars all reuse
    that clustering and its sort order, one shuffle in all. Wider buckets
    (hours, days) could put a busy instrument's whole day on one task, so
    they take two steps instead: trades are pivoted per row key, then bars
    are aggregated with a map-side partial step, which a hot bucket cannot
    overload.
    """
    keyed = with_trade_key(market_cells(cells, [PRICE, VOLUME], start_row=start_row))
    keyed = keyed.withColumn("bar_s", floor_bucket("epoch_s", width_s))
    if width_s <= 60:
        keyed = keyed.repartition("ric", "bar_s")
    ticks = pivot_ticks(
        keyed, group_cols=["ric", "bar_s", "epoch_s"], fill=fill, require_price=require_price, strict=strict
    )
    return ticks.groupBy("ric", "bar_s").agg(*bar_measures(vwap=vwap))


BID = "BID"
ASK = "ASK"


def quote_spreads(cells: DataFrame, width_s: int = 60, strict: bool = True) -> DataFrame:
    """Bid/ask spread per instrument and bucket from the quote cells.

    A quote is a row key whose newest BID and ASK cells both exist. Per (ric,
    bar_s): number of quotes, mean, least and greatest spread (ask - bid),
    and the mid price of the last quote by (epoch_s, row_key). Cells are
    clustered once by (ric, bar_s), as for bars.
    """
    keyed = with_trade_key(market_cells(cells, [BID, ASK]))
    keyed = keyed.withColumn("bar_s", floor_bucket("epoch_s", width_s)).repartition("ric", "bar_s")
    quotes = pivot_ticks(
        keyed, group_cols=["ric", "bar_s", "epoch_s"], price=BID, volume=ASK, fill=None, strict=strict
    )
    quotes = quotes.filter(F.col("price").isNotNull() & F.col("volume").isNotNull())
    spread = F.col("volume") - F.col("price")
    mid = (F.col("volume") + F.col("price")) / 2
    return quotes.groupBy("ric", "bar_s").agg(
        F.count(F.lit(1)).alias("n_quotes"),
        F.avg(spread).alias("mean_spread"),
        _nan_aware(F.min, spread).alias("min_spread"),
        _nan_aware(F.max, spread).alias("max_spread"),
        F.max_by(mid, _order()).alias("last_mid"),
    )


def _sequence(t: DataFrame, out_cols: list[str]) -> DataFrame:
    """Previous price and session start for ticks clustered by (ric, day, minute).

    Inside a minute a window gives the previous price. The first tick of a
    minute takes the last price of the nearest earlier minute of the same
    day, from a table with one row per (ric, day, minute), whose windows hold
    at most one row per minute of a day. The join back is keyed on the
    minute; with non-nullable keys no filters are inferred into either branch,
    so both read the same clustered ticks, Spark reuses that one shuffle, and
    a sort-merge join (when the minute table is too big to broadcast) keeps
    the ticks where they are. Nullable keys fall back to null-safe equality.
    """
    w = Window.partitionBy("ric", "day", "minute").orderBy(*TICK_ORDER)
    inner = t.withColumn("_prev", F.lag("price").over(w)).withColumn("_first", F.row_number().over(w) == 1)
    minutes = t.groupBy("ric", "day", "minute").agg(F.max_by("price", _order()).alias("_last"))
    wm = Window.partitionBy("ric", "day").orderBy("minute")
    minutes = minutes.select(
        F.col("ric").alias("_ric"),
        F.col("day").alias("_day"),
        F.col("minute").alias("_minute"),
        F.lag("_last").over(wm).alias("_prev_minute_last"),
        F.lag("minute").over(wm).isNull().alias("_day_first_minute"),
    )
    nullable = any(f.nullable for f in t.schema.fields if f.name in ("ric", "day", "minute"))
    pairs = [(inner[c], minutes[f"_{c}"]) for c in ("ric", "day", "minute")]
    on = [a.eqNullSafe(b) if nullable else a == b for a, b in pairs]
    joined = inner.join(minutes, on, "inner")
    return joined.select(
        *out_cols,
        "day",
        F.when(F.col("_first"), F.col("_prev_minute_last")).otherwise(F.col("_prev")).alias("prev_price"),
        (F.col("_first") & F.col("_day_first_minute")).alias("is_session_start"),
    )


def _sequenced(ticks: DataFrame, tz: str) -> DataFrame:
    """Per tick of a tick table: the previous price of its (ric, day) and whether it opens the day."""
    t = ticks.withColumn("day", local_date("epoch_s", tz)).withColumn("minute", floor_bucket("epoch_s", 60))
    return _sequence(t.repartition("ric", "day", "minute"), list(ticks.columns))


def sequenced_prices(
    cells: DataFrame, tz: str = "UTC", start_row: str | None = None, strict: bool = True
) -> DataFrame:
    """Price ticks straight from a cell table, with previous price and session start.

    Only the price column is scanned. Cells are clustered once by (ric, day,
    minute); resolving versions, pivoting and the in-minute window reuse that
    clustering and the sort order of the pivot.
    """
    keyed = with_trade_key(market_cells(cells, [PRICE], start_row=start_row))
    day, minute = local_date("epoch_s", tz), floor_bucket("epoch_s", 60)
    if strict:
        # The time always parses here, so the derived keys are never NULL; saying
        # so keeps joins on them free of inferred filters.
        day, minute = F.coalesce(day, F.date_from_unix_date(F.lit(0))), F.coalesce(minute, F.lit(0).cast("bigint"))
    keyed = keyed.withColumn("day", day).withColumn("minute", minute)
    t = pivot_ticks(
        keyed.repartition("ric", "day", "minute"),
        group_cols=["ric", "day", "minute", "epoch_s"],
        volume=None,
        strict=strict,
    )
    return _sequence(t, ["row_key", "ric", "epoch_s", "price"])


def session_starts(ticks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Every tick with ``is_session_start``: true for the first tick of its ric and day in ``tz``."""
    return _sequenced(ticks, tz).select("row_key", "ric", "epoch_s", "is_session_start")


def deltas_of(seq: DataFrame) -> DataFrame:
    """Deltas from sequenced ticks: every tick but a day's first, price minus previous price."""
    return seq.filter(~F.col("is_session_start")).select(
        "row_key", "ric", "epoch_s", (F.col("price") - F.col("prev_price")).alias("delta")
    )


def price_deltas(ticks: DataFrame, tz: str = "UTC") -> DataFrame:
    """Price minus the previous price of the same ric and day; a day's first tick emits nothing.

    Zero deltas are kept and NaN propagates.
    """
    return deltas_of(_sequenced(ticks, tz))


def bar_close_changes(bars: DataFrame) -> DataFrame:
    """Close minus the previous bar's close within each ric and UTC day.

    A day holds at most one bar per minute, so each window group is bounded.
    """
    w = Window.partitionBy("ric", "_day").orderBy("bar_s")
    return (
        bars.withColumn("_day", utc_date("bar_s"))
        .withColumn("change", F.col("close") - F.lag("close").over(w))
        .withColumn("_has_prev", F.lag("bar_s").over(w).isNotNull())
        .filter(F.col("_has_prev"))
        .select("ric", "bar_s", "change")
    )


def instrument_summary(ticks: DataFrame) -> DataFrame:
    """Trade count, first/last time, trading days, volume and last price per ric.

    Two aggregation steps (per ric and day, then per ric) give an exact count of
    days without a distinct aggregate and keep a busy instrument spread out.
    """
    daily = ticks.groupBy("ric", utc_date("epoch_s").alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("epoch_s").alias("first"),
        F.max("epoch_s").alias("last"),
        F.sum("volume").alias("volume"),
        F.max(F.struct(*TICK_ORDER, F.col("price"))).alias("last_tick"),
    )
    return daily.groupBy("ric").agg(
        F.sum("n").cast("bigint").alias("n_ticks"),
        F.min("first").alias("first_epoch_s"),
        F.max("last").alias("last_epoch_s"),
        F.count(F.lit(1)).cast("bigint").alias("n_days"),
        F.sum("volume").cast("double").alias("volume"),
        F.max("last_tick").getField("price").alias("last_price"),
    )


def approx_price_quantiles(ticks: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Approximate median and 95th percentile price per ric and UTC day.

    NaN prices are left out. ``percentile_approx`` keeps a mergeable sketch,
    so a busy instrument's day is summarised map-side before any shuffle. Its
    rank error is at most n / ``accuracy``, and a group smaller than the
    sketch's buffer is answered exactly.
    """
    priced = ticks.filter(~F.isnan("price"))
    q = F.percentile_approx("price", [0.5, 0.95], accuracy)
    return (
        priced.groupBy("ric", utc_date("epoch_s").alias("day"))
        .agg(q.alias("_q"))
        .select("ric", "day", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))
    )
