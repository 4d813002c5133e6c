"""Written intermediate tables: each is computed once and survives lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.store import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")
