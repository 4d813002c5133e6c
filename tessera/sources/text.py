"""Text-file sources and sinks: whole lines, key/value lines, tab-separated output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import cut_at_first
from tessera.functions.numbers import java_double_string

LINES_SCHEMA = "file STRING, byte_offset BIGINT, line STRING"


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """A table of text lines (file, byte_offset, line) stored as Parquet."""
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """Whole lines of text files as (line); blank lines and quotes are kept as written.

    Lines end at a line feed, a carriage return or both, or at ``line_sep`` alone if given.
    """
    return spark.read.text(list(paths) if not isinstance(paths, str) else paths, lineSep=line_sep).select(F.col("value").alias("line"))


def read_kv_text(spark: SparkSession, paths: str | Sequence[str], sep: str = ",") -> DataFrame:
    """Key/value text: each line cut at its first ``sep`` into (key, value), '' if absent.

    Lines end at a line feed alone, so a carriage return is part of its line.
    """
    lines = read_text_lines(spark, paths, line_sep="\n")
    key, value = cut_at_first(F.col("line"), sep)
    return lines.select(key.alias("key"), value.alias("value"))


def kv_line(key: Column | str, value: Column | str, sep: str = "\t") -> Column:
    """'key<sep>value' text; NULL parts print as empty text so fields never shift."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    return F.concat(F.coalesce(k.cast("string"), F.lit("")), F.lit(sep), F.coalesce(v.cast("string"), F.lit("")))


def write_kv_text(
    df: DataFrame, path: str, key: str = "key", value: str = "value", sep: str = "\t", mode: str = "errorifexists"
) -> None:
    """Write 'key<TAB>value' lines, no header and no quoting.

    ``mode`` is a Spark save mode: 'errorifexists' refuses an existing path,
    'overwrite' replaces it.
    """
    df.select(kv_line(key, value, sep).alias("value")).write.mode(mode).text(path)


def bar_line_value(sep: str = ",") -> Column:
    """'open,high,low,close,volume,n_ticks' with doubles in shortest round-trip form; NULL prints as empty text."""
    nums = [java_double_string(F.col(c)) for c in ("open", "high", "low", "close", "volume")]
    return F.concat_ws(sep, *(F.coalesce(x, F.lit("")) for x in (*nums, F.col("n_ticks").cast("string"))))


def bar_line_key() -> Column:
    """'ric|bar_s' with bar_s in plain decimal."""
    return F.concat(F.coalesce(F.col("ric"), F.lit("")), F.lit("|"), F.col("bar_s").cast("string"))


def bar_lines(bars: DataFrame, sep: str = "\t") -> DataFrame:
    """Bars as 'ric|bar_s<sep>open,high,low,close,volume,n_ticks' text lines."""
    return bars.select(F.concat(bar_line_key(), F.lit(sep), bar_line_value()).alias("value"))


def kv_lines(df: DataFrame, key: str = "key", value: str = "value", sep: str = "\t") -> DataFrame:
    """Records as 'key<sep>value' text lines."""
    return df.select(kv_line(key, value, sep).alias("value"))


def write_bars_text(bars: DataFrame, path: str, sep: str = "\t", mode: str = "errorifexists") -> None:
    """Export bars as 'ric|bar_s<sep>open,high,low,close,volume,n_ticks' lines to ``path``."""
    bar_lines(bars, sep).write.mode(mode).text(path)


def read_kv_lines(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """Read back key/value text written by the sinks above as (line_key, line_value)."""
    return read_kv_text(spark, path, sep).select(F.col("key").alias("line_key"), F.col("value").alias("line_value"))
