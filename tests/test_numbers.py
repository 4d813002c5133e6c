"""Binary doubles decode exactly and print as text that reads back to the same value."""

from __future__ import annotations

import math
import random
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.functions.numbers import decode_be_double, java_double_string


def java_text(x: float) -> str:
    """Java's shortest round-trip text of a double, built from Python's shortest repr."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    digits, exp = repr(abs(x)).lower().split("e") if "e" in repr(abs(x)) else (repr(abs(x)), "0")
    whole, _, frac = digits.partition(".")
    mantissa = (whole + frac).lstrip("0").rstrip("0") or "0"
    point = len(whole.lstrip("0")) + int(exp) if whole.lstrip("0") else int(exp) - (len(frac) - len(frac.lstrip("0")))
    if 1e-3 <= abs(x) < 1e7:
        if point > 0:
            text = mantissa[:point].ljust(point, "0") + "." + (mantissa[point:] or "0")
        else:
            text = "0." + "0" * (-point) + mantissa
    else:
        text = mantissa[0] + "." + (mantissa[1:] or "0") + "E" + str(point - 1)
    return sign + text


def test_random_bit_patterns_decode_exactly(spark):
    rng = random.Random(20250303)
    blobs = [rng.randbytes(8) for _ in range(20000)]
    blobs += [struct.pack(">d", v) for v in (0.0, -0.0, 5e-324, -5e-324, 2.2250738585072014e-308, float("inf"), -float("inf"))]
    df = spark.createDataFrame([(b,) for b in blobs], "b BINARY")
    got = df.select("b", decode_be_double("b").alias("x")).collect()
    for row in got:
        want = struct.unpack(">d", bytes(row.b))[0]
        assert (math.isnan(want) and math.isnan(row.x)) or struct.pack(">d", row.x) == bytes(row.b)


def test_text_reads_back_and_is_shortest_below_1e16(spark):
    """Below 10^16 the text is exactly the shortest; above, it always reads back."""
    rng = random.Random(7)
    values = [round(rng.uniform(0.01, 5000), 2) for _ in range(3000)]
    values += [float(rng.randint(0, 10**12)) for _ in range(3000)]
    values += [struct.unpack(">d", rng.randbytes(8))[0] for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    for row in df.select("x", java_double_string("x").alias("t")).collect():
        if math.isnan(row.x):
            assert row.t == "NaN"
            continue
        assert float(row.t.replace("Infinity", "inf")) == row.x
        if abs(row.x) < 1e16:
            assert row.t == java_text(row.x)


def test_structured_values_print_exactly_shortest(spark):
    # Powers of two and small multiples, subnormals included, are where the runtime's own
    # conversion most often emits a digit too many.
    values = [math.ldexp(m, e) for m in (1.0, 3.0, 5.0) for e in range(-1074, 1000, 3)]
    values = [v for v in values if math.isfinite(v) and v != 0]
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    for row in df.select("x", java_double_string("x").alias("t")).collect():
        assert row.t == java_text(row.x)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(allow_nan=False, width=64), min_size=1, max_size=50))
def test_any_finite_double_round_trips_through_text(spark, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x DOUBLE")
    for row in df.select("x", java_double_string("x").alias("t")).collect():
        assert float(row.t.replace("Infinity", "inf")) == row.x
