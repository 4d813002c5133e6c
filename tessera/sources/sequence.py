"""Hadoop SequenceFiles of text key/value records.

Spark's DataFrame API has no SequenceFile format, so these go through the RDD
API, the one place the library needs it. Each task converts its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_WRITABLE = "org.apache.hadoop.io.Text"


def write_sequence_file(df: DataFrame, path: str, key: str = "key", value: str = "value") -> None:
    """Write (key, value) string columns as SequenceFiles of (Text, Text) records."""
    pairs = df.select(key, value).rdd.map(lambda r: (r[0], r[1]))
    pairs.saveAsSequenceFile(path)


def read_sequence_file(
    spark: SparkSession, path: str, key: str = "key", value: str = "value"
) -> DataFrame:
    """Read SequenceFiles of (Text, Text) records as a (key, value) DataFrame."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT_WRITABLE, TEXT_WRITABLE)
    return spark.createDataFrame(rdd, f"{key} STRING, {value} STRING")
