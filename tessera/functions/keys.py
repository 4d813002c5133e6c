"""Column expressions for composite keys, text records and time buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.numbers import lenient_int, strict_int

# The row key of a trade cell is 'RIC|SECONDS'.
ROW_KEY_SEP = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_key_parts(row_key: Column | str) -> Column:
    """Split a row key at '|' after dropping trailing empty parts.

    'A|1|' gives ['A', '1'], '|1' gives ['', '1'], 'A||1' gives three parts.
    ``\\z`` anchors at the true end of the text, so a trailing newline is kept.
    """
    trimmed = F.regexp_replace(_col(row_key), r"\|+\z", "")
    return F.split(trimmed, r"\|", -1)


def is_well_formed_key(row_key: Column | str) -> Column:
    """True when the row key has exactly two parts; the time is not checked."""
    return F.size(row_key_parts(row_key)) == 2


def key_ric(row_key: Column | str) -> Column:
    """Instrument code: the first part, as written (case-sensitive, may be empty)."""
    return F.get(row_key_parts(row_key), 0)


def key_epoch_s(row_key: Column | str, strict: bool = True) -> Column:
    """Trade time: the second part as a signed 64-bit integer.

    With ``strict`` a bad time fails the job; otherwise it gives NULL.
    """
    text = F.get(row_key_parts(row_key), 1)
    return strict_int(text, "bigint", "trade time") if strict else lenient_int(text, "bigint")


def cut_at_first(line: Column | str, sep: str = ",") -> tuple[Column, Column]:
    """Cut text at the first ``sep``: (before, after); no separator gives after = ''.

    Nothing is trimmed or unquoted. Plain substring search, no regular expression.
    """
    text = _col(line)
    pos = F.instr(text, sep)
    key = F.when(pos > 0, text.substr(F.lit(1), pos - 1)).otherwise(text)
    value = F.when(pos > 0, text.substr(pos + F.lit(len(sep)), F.lit(2147483647))).otherwise(F.lit(""))
    return key, value


def floor_bucket(epoch_s: Column | str, width_s: int) -> Column:
    """Largest multiple of ``width_s`` not above ``epoch_s`` (59 -> 0, -1 -> -60)."""
    e = _col(epoch_s)
    return e - F.pmod(e, F.lit(width_s).cast("bigint"))


def utc_date(epoch_s: Column | str) -> Column:
    """UTC calendar date of an epoch second, independent of the session zone."""
    return F.date_from_unix_date(F.floor(_col(epoch_s) / F.lit(86400)).cast("int"))


def local_date(epoch_s: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of an epoch second in zone ``tz`` (daylight saving included).

    Works on TIMESTAMP_NTZ wall-clock values so the session zone never enters.
    """
    if tz in ("UTC", "Etc/UTC", "Z", "+00:00"):
        return utc_date(epoch_s)
    wall_utc = F.timestamp_add("SECOND", _col(epoch_s), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), wall_utc).cast("date")
