"""Operators over versioned wide-column cell tables.

A cell table has one row per stored cell version:
``row_key STRING, family STRING, qualifier STRING, version BIGINT, value BINARY``.
The newest version of a cell is its current value; equal newest versions are
settled by the greatest value bytes, a NULL value counting least. That rule is
a ``max`` over ``struct(version, value)``, because Spark orders structs field by
field with NULL lowest and compares binary values as unsigned bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import is_well_formed_key, row_key_parts, utc_date
from tessera.functions.numbers import check, decode_be_double, is_double_bytes, is_signed_int, lenient_int

MARKET_FAMILY = "TsData"
PRICE = "TRDPRC_1"
VOLUME = "TRDVOL_1"
CELL_KEY = ("row_key", "family", "qualifier")
CELL_COLUMNS = ("row_key", "family", "qualifier", "version", "value")


def newest_version(version: str = "version", value: str = "value") -> Column:
    """Aggregate picking the newest (version, value) of a cell as a struct."""
    return F.max(F.struct(F.col(version).alias("version"), F.col(value).alias("value")))


def current_cells(cells: DataFrame, keys: Sequence[str] = CELL_KEY) -> DataFrame:
    """One row per cell key with its newest version and that version's value.

    Exact repeats collapse and superseded versions vanish. The aggregate runs
    map-side first, so repeated writes of a cell are merged before the shuffle.
    """
    return (
        cells.groupBy(*keys)
        .agg(newest_version().alias("cell"))
        .select(*keys, F.col("cell.version").alias("version"), F.col("cell.value").alias("value"))
    )


def market_cells(
    cells: DataFrame,
    qualifiers: Sequence[str] = (PRICE, VOLUME),
    family: str = MARKET_FAMILY,
    start_row: str | None = None,
) -> DataFrame:
    """Cells of the given family and qualifiers, optionally from ``start_row`` on.

    The filters are on stored columns, so they reach the Parquet scan.
    """
    cond = (F.col("family") == family) & F.col("qualifier").isin(list(qualifiers))
    if start_row is not None:
        cond = cond & (F.col("row_key") >= F.lit(start_row))
    return cells.filter(cond)


def scan_cells(
    cells: DataFrame, family: str = MARKET_FAMILY, qualifiers: Sequence[str] = (PRICE, VOLUME)
) -> DataFrame:
    """What a column-restricted read of the store sees: newest version per cell."""
    return current_cells(market_cells(cells, qualifiers, family)).select(*CELL_COLUMNS)


def scan_key_range(
    cells: DataFrame, start_row: str = "MSFT", family: str = MARKET_FAMILY, qualifier: str = PRICE
) -> DataFrame:
    """Newest version per row key of one column, from ``start_row`` (inclusive) to the end."""
    picked = market_cells(cells, [qualifier], family, start_row=start_row)
    return current_cells(picked, ["row_key"]).select("row_key", "version", "value")


def drop_malformed_keys(cells: DataFrame) -> DataFrame:
    """Keep rows whose row key splits into exactly two parts; drop the rest silently."""
    return cells.filter(is_well_formed_key("row_key"))


def with_trade_key(df: DataFrame, strict: bool = True) -> DataFrame:
    """Drop malformed row keys and add ``ric`` and ``epoch_s`` parsed from the rest.

    The key is split once; the parts feed the shape test and both fields.
    Both fields are declared non-nullable where parsing guarantees a value
    (the code always exists for a two-part key; a strict time either parses
    or fails the job), so joins on them infer no extra filters.
    """
    parts = df.withColumn("_parts", row_key_parts("row_key")).filter(F.size("_parts") == 2)
    time_text = F.get(F.col("_parts"), 1)
    if strict:
        bad = F.concat(F.lit("not a bigint trade time in row key: "), F.col("row_key"))
        parts = parts.filter(check(is_signed_int(time_text, "bigint"), bad))
        time = F.coalesce(time_text.try_cast("bigint"), F.lit(0).cast("bigint"))
    else:
        time = lenient_int(time_text, "bigint")
    return (
        parts.withColumn("ric", F.coalesce(F.get(F.col("_parts"), 0), F.lit("")))
        .withColumn("epoch_s", time)
        .drop("_parts")
    )


def split_row_keys(cells: DataFrame) -> DataFrame:
    """Distinct well-formed row keys as (row_key, ric, epoch_s); a bad time fails."""
    keys = cells.select("row_key").distinct()
    return with_trade_key(keys).select("row_key", "ric", "epoch_s")


def decode_cell_values(cells: DataFrame, family: str = MARKET_FAMILY) -> DataFrame:
    """Every market-data cell with its value read as a big-endian double (NULL if not 8 bytes)."""
    return cells.filter(F.col("family") == family).select(
        "row_key", "qualifier", "version", decode_be_double("value").alias("num")
    )


def pivot_ticks(
    cells: DataFrame,
    group_cols: Sequence[str] = (),
    price: str = PRICE,
    volume: str | None = VOLUME,
    fill: float | None = 0.0,
    require_price: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Pivot each row key's newest price and volume cells into one trade record.

    ``group_cols`` are extra columns that depend on the row key only (such as
    ``ric``, ``epoch_s`` or a bucket); grouping on them lets a caller keep an
    existing partitioning. Only winning cells are decoded, and an undecodable
    winner fails the job; with ``strict=False`` that trade is left out instead
    (a stream does this, since a later write may still supersede the cell).
    ``fill`` replaces an absent cell; ``require_price`` drops trades without a
    price cell instead.
    """
    aggs = [F.max(F.when(F.col("qualifier") == price, F.struct("version", "value"))).alias("_p")]
    if volume is not None:
        aggs.append(F.max(F.when(F.col("qualifier") == volume, F.struct("version", "value"))).alias("_v"))
    grouped = cells.groupBy(*group_cols, "row_key").agg(*aggs)
    if require_price:
        grouped = grouped.filter(F.col("_p").isNotNull())
    for c, what in [("_p", "price"), ("_v", "volume")] if volume is not None else [("_p", "price")]:
        usable = F.col(c).isNull() | is_double_bytes(F.col(f"{c}.value"))
        if strict:
            bad = F.concat(F.lit(f"undecodable {what} cell in row key "), F.col("row_key"))
            grouped = grouped.filter(check(usable, bad))
        else:
            grouped = grouped.filter(usable)

    def settle(c: str, what: str) -> Column:
        decoded = decode_be_double(F.col(f"{c}.value"))
        return F.coalesce(decoded, F.lit(fill).cast("double")) if fill is not None else decoded

    cols = [*group_cols, "row_key", settle("_p", "price").alias("price")]
    if volume is not None:
        cols.append(settle("_v", "volume").alias("volume"))
    return grouped.select(*cols)


def cells_to_ticks(cells: DataFrame, fill: float = 0.0) -> DataFrame:
    """(row_key, price, volume) per row key holding a price or volume cell; keys not parsed."""
    return pivot_ticks(market_cells(cells), fill=fill)


def corrected_trades(cells: DataFrame, family: str = MARKET_FAMILY, qualifier: str = PRICE) -> DataFrame:
    """Price cells written more than once: first and current version and value per row key.

    Versions are first reduced to one value each (greatest bytes, NULL least),
    so exact repeats count once. Undecodable values read as NULL.
    """
    per_version = (
        cells.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
        .groupBy("row_key", "version")
        .agg(F.max("value").alias("value"))
    )
    per_key = per_version.groupBy("row_key").agg(
        F.count("*").alias("n_versions"),
        F.min(F.struct("version", "value")).alias("first"),
        F.max(F.struct("version", "value")).alias("current"),
    )
    return per_key.filter(F.col("n_versions") >= 2).select(
        "row_key",
        "n_versions",
        F.col("first.version").alias("first_version"),
        decode_be_double("first.value").alias("first_value"),
        F.col("current.version").alias("current_version"),
        decode_be_double("current.value").alias("current_value"),
    )


def late_writes_by_day(
    cells: DataFrame,
    max_lag_ms: int = 3_600_000,
    family: str = MARKET_FAMILY,
    qualifiers: Sequence[str] = (PRICE, VOLUME),
) -> DataFrame:
    """Cells written more than ``max_lag_ms`` after their trade, per instrument and UTC day.

    Every stored version counts. Partial aggregation keeps a busy instrument's
    day from landing whole on one task.
    """
    keyed = with_trade_key(market_cells(cells, qualifiers, family))
    lag = F.col("version") - F.col("epoch_s") * F.lit(1000)
    return (
        keyed.withColumn("lag_ms", lag)
        .filter(F.col("lag_ms") > F.lit(max_lag_ms))
        .groupBy("ric", utc_date("epoch_s").alias("day"))
        .agg(F.count("*").alias("n_late"), F.max("lag_ms").alias("worst_lag_ms"))
    )


def cell_problem(family: str = MARKET_FAMILY) -> Column:
    """Why a cell row is unusable: 'bad_key', 'bad_value' or NULL when it is fine."""
    parts_ok = is_well_formed_key("row_key")
    time_ok = is_signed_int(F.get(row_key_parts("row_key"), 1), "bigint")
    return F.when(~(parts_ok & F.coalesce(time_ok, F.lit(False))), F.lit("bad_key")).when(
        (F.col("family") == family) & ~is_double_bytes("value"), F.lit("bad_value")
    )


def quarantined_cells(cells: DataFrame, family: str = MARKET_FAMILY) -> DataFrame:
    """Failing cell rows with their reason, repeats kept."""
    return cells.withColumn("reason", cell_problem(family)).filter(F.col("reason").isNotNull())


def clean_cells(cells: DataFrame, family: str = MARKET_FAMILY) -> DataFrame:
    """Cell rows that pass :func:`cell_problem`."""
    return cells.filter(cell_problem(family).isNull())


def merge_cells(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a batch of cell writes into a cell table: newest version per cell wins.

    Order and origin never matter, so applying the same batch again is a no-op.
    """
    both = stored.select(*CELL_COLUMNS).unionByName(batch.select(*CELL_COLUMNS))
    return current_cells(both)
