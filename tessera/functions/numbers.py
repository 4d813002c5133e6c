"""Column expressions for strict integer text and binary IEEE-754 doubles.

Everything here is a plain Spark Column built from built-in functions; no Python
runs per row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits, leading zeros allowed. Spark's
# casts also accept surrounding blanks and non-ASCII forms, so the pattern is
# the gate and the cast only does range checking.
SIGNED_INT_PATTERN = r"\A[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_signed_int(text: Column | str, type_name: str = "int") -> Column:
    """True when ``text`` is an optionally signed ASCII integer in range."""
    t = _col(text)
    return t.rlike(SIGNED_INT_PATTERN) & t.try_cast(type_name).isNotNull()


def strict_int(text: Column | str, type_name: str = "int", what: str = "value") -> Column:
    """Parse ``text`` as an integer, raising (failing the job) on bad text.

    ``'007'`` gives 7, ``'+5'`` gives 5; ``''``, ``' 12'``, ``'1.5'`` and
    out-of-range numbers raise. NULL input raises as well.
    """
    t = _col(text)
    return F.when(is_signed_int(t, type_name), t.try_cast(type_name)).otherwise(
        F.raise_error(F.concat(F.lit(f"not a {type_name} {what}: '"), F.coalesce(t, F.lit("NULL")), F.lit("'")))
    )


def check(condition: Column, message: Column | str) -> Column:
    """A filter condition that is true when ``condition`` holds and fails the job otherwise.

    Used as a filter, the check runs whichever columns a later step keeps;
    a failing check inside a projection could be pruned away.
    """
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(condition, F.lit(True)).otherwise(F.raise_error(msg))


def lenient_int(text: Column | str, type_name: str = "int") -> Column:
    """Parse like :func:`strict_int` but give NULL instead of failing."""
    t = _col(text)
    return F.when(is_signed_int(t, type_name), t.try_cast(type_name))


def is_double_bytes(value: Column | str) -> Column:
    """True when a binary value holds exactly 8 bytes."""
    v = _col(value)
    return v.isNotNull() & (F.octet_length(v) == 8)


def _computed_once(value: Column, formula: Callable[[Column], Column]) -> Column:
    """``formula`` of ``value``, with ``value`` computed once however often the formula names it."""
    return F.get(F.transform(F.array(value), formula), 0)


def decode_be_double(value: Column | str) -> Column:
    """Read 8 big-endian bytes as an IEEE-754 double; NULL for anything else.

    Spark has no bit-cast, so the 64 bits are rebuilt with integer arithmetic:
    the hex text is converted to a signed long, the exponent and fraction are
    masked out, and the magnitude is assembled with exact powers of two.
    Subnormals, both zeros, infinities and NaN decode exactly.
    """
    v = _col(value)

    def assembled(bits: Column) -> Column:
        exponent = F.shiftright(bits, 52).bitwiseAND(F.lit(2047))
        fraction = bits.bitwiseAND(F.lit((1 << 52) - 1))
        magnitude = (
            F.when(exponent == 0, fraction.cast("double") * F.pow(F.lit(2.0), F.lit(-1074)))
            .when(exponent == 2047, F.when(fraction == 0, F.lit(float("inf"))).otherwise(F.lit(float("nan"))))
            .otherwise((fraction + F.lit(1 << 52)).cast("double") * F.pow(F.lit(2.0), exponent - 1075))
        )
        return F.when(bits < 0, -magnitude).otherwise(magnitude)

    return F.when(is_double_bytes(v), _computed_once(F.conv(F.hex(v), 16, -10).cast("bigint"), assembled))


def strict_double(value: Column | str, what: str = "cell value") -> Column:
    """Decode like :func:`decode_be_double` but fail the job on bad bytes."""
    v = _col(value)
    return F.when(is_double_bytes(v), decode_be_double(v)).otherwise(
        F.raise_error(F.concat(F.lit(f"undecodable {what}: "), F.coalesce(F.hex(v), F.lit("NULL"))))
    )


_MIN_NORMAL = 2.2250738585072014e-308


def _java_layout(x: Column, text: Column) -> Column:
    """Java's layout of a double given any scientific text of it ('d.dddE±n').

    Plain notation for magnitudes in [0.001, 10^7), ``d.dddEn`` otherwise; at
    least one fractional digit either way.
    """
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", ""), r"0+$", "")
    exp = F.regexp_extract(text, r"E([+-]?[0-9]+)$", 1).cast("int")
    rest = F.substring(digits, 2, 64)
    scientific = F.concat(
        sign, F.substring(digits, 1, 1), F.lit("."), F.when(rest == "", F.lit("0")).otherwise(rest), F.lit("E"), exp.cast("string")
    )
    whole = F.rpad(digits.substr(F.lit(1), exp + 1), exp + 1, "0")
    frac = digits.substr(exp + 2, F.lit(64))
    plain_big = F.concat(whole, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))
    plain_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, plain_big).otherwise(plain_small))
    ax = F.abs(x)
    return F.when((ax >= F.lit(1e-3)) & (ax < F.lit(1e7)), plain).otherwise(scientific)


def _candidates(x: Column, p: Column) -> Column:
    """Scientific texts of ``x`` with p+1 significant digits: the rounded one, then one unit
    above and below in the last digit.

    The runtime rounds its own digits, which can be off by one unit, so the
    neighbours cover the double-rounding case.
    """
    text = F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("E")), x)
    digits = F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", "")
    exp = F.regexp_extract(text, r"E([+-]?[0-9]+)$", 1).cast("int")
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))

    def build(ds: Column) -> Column:
        shift = F.length(ds) - F.length(digits)
        return F.concat(sign, F.substring(ds, 1, 1), F.lit("."), F.substring(ds, 2, 64), F.lit("E"), (exp + shift).cast("string"))

    number = digits.cast("decimal(20,0)")
    up = (number + F.lit(1)).cast("decimal(20,0)").cast("string")
    down = (number - F.lit(1)).cast("decimal(20,0)").cast("string")
    return F.array(text, build(up), build(down))


def _significant_digits(text: Column) -> Column:
    mantissa = F.regexp_extract(text, r"^-?([0-9.]+)", 1)
    return F.length(F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), r"^0+|0+$", ""))


def java_double_string(value: Column | str) -> Column:
    """Text of a double as the shortest decimal that reads back to it, in Java's layout.

    At least one fractional digit (``10.0``), ``E`` notation below 0.001 and
    from 10^7 (``1.0E7``), ``NaN``/``Infinity`` spelled out. Spark's own cast
    is already shortest except where the Java runtime's conversion emits 16 or
    more significant digits, or for subnormal values. Those rows first check
    whether a text one digit shorter reads back; only then are 1 to 17 digits
    tried, keeping the first text that reads back to the same double. The
    candidates are array expressions evaluated in that branch alone, so
    generated code stays small and common values stay fast.
    """
    x = _col(value)
    cast = x.cast("string")
    ax = F.abs(x)
    n = _significant_digits(cast)
    suspicious = ((n >= 16) | ((ax < F.lit(_MIN_NORMAL)) & (ax > 0))) & (n >= 2)
    # If any shorter text reads back, one with exactly n-1 digits does too (pad it with
    # zeros), so a single check rules out the common case of a genuinely long value.
    shorter_exists = F.exists(_candidates(x, n - 2), lambda t: t.cast("double") == x)
    texts = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(16)), lambda p: _candidates(x, p)))
    shorter = F.get(F.filter(texts, lambda t: t.cast("double") == x), 0)
    searched = _java_layout(x, shorter)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x) | (ax == F.lit(float("inf"))), cast)
        .when(suspicious & shorter_exists, searched)
        .otherwise(cast)
    )


def correlation(a: Column | str, b: Column | str) -> Column:
    """Aggregate: Pearson correlation of the rows that hold both, NULL where either side does not vary.

    Spark's own ``corr`` divides by zero there, which fails the job in ANSI mode.
    """
    a, b = _col(a), _col(b)
    both = a.isNotNull() & b.isNotNull()
    a, b = F.when(both, a), F.when(both, b)
    return F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
