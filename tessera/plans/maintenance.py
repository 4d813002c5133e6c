"""Jobs that keep stored tables current: compaction, late-write merges, bar upserts,
incremental counts, and validation with quarantine.

Stored tables are versioned folders (see :mod:`tessera.sources.store`): a job
writes a complete new version and commits it with one marker, so readers see
the old or the new table, never a mix, and a stopped run can simply be rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import floor_bucket
from tessera.operators import cells as C
from tessera.operators import citations as X
from tessera.operators import ticks as T
from tessera.sources.cells import CELL_SCHEMA, read_cells
from tessera.sources.store import publish_table, publish_tables, read_table, scratch_path

BAR_SCHEMA = (
    "ric STRING, bar_s BIGINT, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, n_ticks BIGINT"
)
COUNT_SCHEMA = "cited INT, n_citations BIGINT"


def _stored_or_path(spark: SparkSession, source: str) -> DataFrame:
    """A cell table from a stored-table root (newest version) or a plain Parquet path/table name."""
    stored = read_table(spark, source, schema=CELL_SCHEMA) if "/" in source else None
    return stored if stored is not None else read_cells(spark, source)


# ---------------------------------------------------------------- cell tables


def compact_cells_job(spark: SparkSession, source: str, target_root: str) -> int:
    """Publish the compacted cell table (newest version per cell) as the next version at ``target_root``.

    ``source`` may be the current version of the same stored table; the new
    version replaces it for readers only once it is complete.
    """
    compacted = C.current_cells(_stored_or_path(spark, source)).select(*C.CELL_COLUMNS)
    return publish_table(spark, compacted, target_root)


def merge_late_cells_job(spark: SparkSession, stored: str, batch: str, target_root: str) -> int:
    """Publish stored cells upserted with a late batch: the newest version of every cell wins.

    Applying the same batch again yields the same table.
    """
    merged = C.merge_cells(_stored_or_path(spark, stored), read_cells(spark, batch))
    return publish_table(spark, merged.select(*C.CELL_COLUMNS), target_root)


def _touched_minutes(batch: DataFrame, width_s: int = 60) -> DataFrame:
    """(ric, bar_s) of every trade cell in a batch of writes."""
    keyed = C.with_trade_key(C.market_cells(batch))
    return keyed.select("ric", floor_bucket("epoch_s", width_s).alias("bar_s")).distinct()


def _cells_of_minutes(cells: DataFrame, minutes: DataFrame, width_s: int = 60) -> DataFrame:
    """Trade cells whose row key falls in one of ``minutes``.

    The minute list grows with the batch, not with the stored table; the
    planner broadcasts it when its measured size allows and shuffles otherwise.
    """
    keyed = C.with_trade_key(C.market_cells(cells)).withColumn("bar_s", floor_bucket("epoch_s", width_s))
    return keyed.join(minutes, ["ric", "bar_s"], "left_semi").select(*C.CELL_COLUMNS)


def revised_bars(stored_cells: DataFrame, batch: DataFrame, width_s: int = 60) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(touched minutes, their bars before the batch, their bars after it).

    Only minutes that received a trade cell are recomputed; a late cell can
    change nothing else.
    """
    minutes = _touched_minutes(batch, width_s)
    before_cells = _cells_of_minutes(stored_cells, minutes, width_s)
    after_cells = before_cells.unionByName(C.market_cells(batch).select(*C.CELL_COLUMNS))
    return minutes, T.bars_from_cells(before_cells, width_s), T.bars_from_cells(after_cells, width_s)


def upsert_minute_bars_job(
    spark: SparkSession, stored_cells: str, bars_root: str, batch: str, width_s: int = 60
) -> int:
    """Bring the stored bar table up to date after a late batch of cell writes.

    Bars of minutes without late trade cells are carried over unchanged; the
    touched minutes are rebuilt from the stored cells plus the batch. The
    result depends only on the stored cells and the batch, so applying the
    same batch twice gives the same table. Fold the batch into the stored
    cells too (:func:`merge_late_cells_job`) before the next batch arrives.
    """
    old_bars = read_table(spark, bars_root, schema=BAR_SCHEMA)
    cells = _stored_or_path(spark, stored_cells)
    minutes, _, new_bars = revised_bars(cells, read_cells(spark, batch), width_s)
    kept = old_bars.join(minutes, ["ric", "bar_s"], "left_anti")
    return publish_table(spark, kept.unionByName(new_bars), bars_root)


def publish_minute_bars(spark: SparkSession, cells: str, bars_root: str, width_s: int = 60) -> int:
    """Build bars from a cell table and publish them as the next version at ``bars_root``."""
    return publish_table(spark, T.bars_from_cells(_stored_or_path(spark, cells), width_s), bars_root)


def bar_revisions(stored_cells: DataFrame, batch: DataFrame, width_s: int = 60) -> DataFrame:
    """Bars a late batch adds or changes, with old and new close and trade count.

    A bar changes when open, high, low, close or n_ticks differ (NaN equal to
    NaN) or the volume moves by more than a relative 1e-9.
    """
    _, before, after = revised_bars(stored_cells, batch, width_s)
    o = before.select(
        "ric", "bar_s", *[F.col(c).alias(f"old_{c}") for c in ("open", "high", "low", "close", "volume", "n_ticks")]
    )
    j = after.join(o, ["ric", "bar_s"], "left")
    # NaN and infinite volumes give no finite difference: they are the same only if they are equal.
    moved, largest = F.abs(F.col("volume") - F.col("old_volume")), F.greatest(F.abs("volume"), F.abs("old_volume"))
    same = (
        F.col("open").eqNullSafe(F.col("old_open"))
        & F.col("high").eqNullSafe(F.col("old_high"))
        & F.col("low").eqNullSafe(F.col("old_low"))
        & F.col("close").eqNullSafe(F.col("old_close"))
        & (F.col("n_ticks") == F.col("old_n_ticks"))
        & (F.col("volume").eqNullSafe(F.col("old_volume")) | ((moved < float("inf")) & (moved <= F.lit(1e-9) * largest)))
    )
    kind = F.when(F.col("old_n_ticks").isNull(), F.lit("added")).when(~same, F.lit("changed"))
    return (
        j.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .select(
            "ric",
            "bar_s",
            "kind",
            "old_close",
            F.col("close").alias("new_close"),
            "old_n_ticks",
            F.col("n_ticks").alias("new_n_ticks"),
        )
    )


# ---------------------------------------------------------------- incremental counts


def incremental_citation_counts_job(
    spark: SparkSession, lines: DataFrame, batch_files: Sequence[str], state_root: str
) -> int:
    """Fold a batch of citation files into stored counts, each file counted exactly once.

    ``lines`` holds (file, line) rows; ``batch_files`` names the files of this
    batch. Files already in the stored ledger are skipped, so resending a file
    or rerunning a batch changes nothing; a file without lines fails the job, as
    its lines would never be counted later. Counts and ledger are published
    together in one version: a failed or stopped run leaves the stored state
    as it was.
    """
    ledger = read_table(spark, state_root, "files", schema="file STRING")
    counts = read_table(spark, state_root, "counts", schema=COUNT_SCHEMA)
    named = list(dict.fromkeys(batch_files))
    counted = set() if ledger is None else {r.file for r in ledger.filter(F.col("file").isin(named)).collect()}
    new_names = [f for f in named if f not in counted]
    new_lines = lines.filter(F.col("file").isin(new_names))
    absent = set(new_names) - {r.file for r in new_lines.select("file").distinct().collect()}
    if absent:
        raise ValueError(f"no lines yet for {sorted(absent)}")
    new_files = spark.createDataFrame([(f,) for f in new_names], "file STRING")
    delta = X.citation_counts(X.drop_header_rows(X.cut_lines(new_lines)))
    merged = delta if counts is None else counts.unionByName(delta)
    total = merged.groupBy("cited").agg(F.sum("n_citations").cast("bigint").alias("n_citations"))
    files = new_files if ledger is None else ledger.unionByName(new_files)
    return publish_tables(spark, {"counts": total, "files": files.distinct()}, state_root)


def stored_counts(spark: SparkSession, state_root: str) -> DataFrame:
    return read_table(spark, state_root, "counts", schema=COUNT_SCHEMA)


# ---------------------------------------------------------------- validation


def validate_cells_job(spark: SparkSession, source: str, clean_root: str, quarantine_root: str) -> DataFrame:
    """Split a cell table into clean rows and quarantined rows with a reason.

    Returns the number of rows per reason (including 'ok'), computed from the
    written tables.
    """
    cells = _stored_or_path(spark, source)
    publish_table(spark, C.clean_cells(cells), clean_root)
    publish_table(spark, C.quarantined_cells(cells), quarantine_root)
    clean = read_table(spark, clean_root).select(F.lit("ok").alias("reason"))
    bad = read_table(spark, quarantine_root).select("reason")
    return clean.unionByName(bad).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def validate_citation_lines_job(
    spark: SparkSession, lines: DataFrame, edges_root: str, quarantine_root: str
) -> DataFrame:
    """Split citation lines into typed edges (citing, cited) and quarantined lines with a reason.

    Returns the number of lines per reason (including 'ok').
    """
    marked = lines.withColumn("reason", X.line_problem("line"))
    passing = X.cut_lines(marked.filter(F.col("reason").isNull()))
    edges = passing.select(
        "file", "byte_offset", F.col("key").alias("citing"), X.cited_int("value").alias("cited")
    )
    publish_table(spark, edges, edges_root)
    publish_table(spark, marked.filter(F.col("reason").isNotNull()).select("file", "byte_offset", "line", "reason"), quarantine_root)
    ok = read_table(spark, edges_root).select(F.lit("ok").alias("reason"))
    bad = read_table(spark, quarantine_root).select("reason")
    return ok.unionByName(bad).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------- queries over a table folder


def compacted_cells(spark: SparkSession, tables: str) -> DataFrame:
    root = scratch_path(spark, "compacted-cells")
    compact_cells_job(spark, f"{tables}/tas_cells.parquet", root)
    return read_table(spark, root, schema=CELL_SCHEMA)


def merged_late_cells(spark: SparkSession, tables: str) -> DataFrame:
    root = scratch_path(spark, "merged-cells")
    merge_late_cells_job(spark, f"{tables}/tas_cells.parquet", f"{tables}/tas_late.parquet", root)
    return read_table(spark, root, schema=CELL_SCHEMA)


def upserted_minute_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Bars of tas_cells, published, then brought up to date with tas_late."""
    root = scratch_path(spark, "minute-bars")
    cells = f"{tables}/tas_cells.parquet"
    publish_minute_bars(spark, cells, root)
    upsert_minute_bars_job(spark, cells, root, f"{tables}/tas_late.parquet")
    return read_table(spark, root, schema=BAR_SCHEMA)


def late_bar_revisions(spark: SparkSession, tables: str) -> DataFrame:
    stored = read_cells(spark, f"{tables}/tas_cells.parquet")
    return bar_revisions(stored, read_cells(spark, f"{tables}/tas_late.parquet"))


def quarantined_cell_rows(spark: SparkSession, tables: str) -> DataFrame:
    clean, bad = scratch_path(spark, "clean-cells"), scratch_path(spark, "cell-quarantine")
    validate_cells_job(spark, f"{tables}/tas_cells.parquet", clean, bad)
    return read_table(spark, bad)


def quarantined_citation_lines(spark: SparkSession, tables: str) -> DataFrame:
    from tessera.sources.text import read_lines_table

    edges, bad = scratch_path(spark, "citation-edges"), scratch_path(spark, "citation-quarantine")
    validate_citation_lines_job(spark, read_lines_table(spark, f"{tables}/cite_lines.parquet"), edges, bad)
    return read_table(spark, bad)
