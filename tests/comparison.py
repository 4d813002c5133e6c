"""Order-insensitive comparison of DataFrames with the rows of DuckDB queries over the same tables."""

from __future__ import annotations

import math


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", round(v, 9) if abs(v) < 1e6 else float(f"{v:.12g}"))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("b", bytes(v))
    if hasattr(v, "isoformat"):
        return ("d", v.isoformat())
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("f", float(v)) if abs(v) < 2**53 else ("i", v)
    return ("s", v)


def duck_rows(tables: str, sql: str, names=("tas_cells", "tas_late", "cite_lines", "count_lines", "patents")):
    import duckdb

    con = duckdb.connect()
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{tables}/{n}.parquet')")
    return con.execute(sql).fetchall()


def assert_same_rows(spark_df, expected_rows):
    got = sorted(tuple(_norm(v) for v in r) for r in spark_df.collect())
    want = sorted(tuple(_norm(v) for v in r) for r in expected_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
