"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables), with ``tables`` the folder that holds
``documents`` and ``labels``, and works on all that the stage before it kept.
Between stages the documents are written as Parquet and read again, so a lost
executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.exact_dedup import drop_exact_duplicates
from tessera.llm.mixing import repeat_documents
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.staging import read_table, staged
from tessera.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents that the toxicity model, fitted on the table ``labels``, lets through."""
    return drop_toxic(docs, read_table(spark, tables, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents left out, kept or repeated, so that each source has its share of all words."""
    return repeat_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 1024 tokens."""
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near-duplicate join", without_near_copies),
    ("source mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Packed sequences of the table ``documents``, after every stage."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
