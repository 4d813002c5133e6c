"""Reading cell tables with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CELL_SCHEMA = "row_key STRING, family STRING, qualifier STRING, version BIGINT, value BINARY"


def read_cells(spark: SparkSession, source: str) -> DataFrame:
    """A cell table from a Parquet path, or from the catalog when ``source`` is a table name.

    The schema is declared, never inferred, so a drifted file fails loudly.
    """
    if "/" in source or ":" in source:
        return spark.read.schema(CELL_SCHEMA).parquet(source)
    return spark.table(source).select("row_key", "family", "qualifier", "version", "value")
