"""Exact duplicate removal through an extendible-hash index kept on shared files.

Every distinct text has one index entry: its 64-bit hash key, its digest, the
document that stays and the number of documents that hold it. Texts that
share a key are told apart by their bytes and stay chained under that key as
separate entries.

The index is cut into buckets of the key's leading bits. A directory with
2^depth slots points to the buckets; an overfull bucket is split in two, and
the directory doubles when a bucket already uses all of its bits. Each bucket
is one range of keys, written to its own folder by one owner task, so looking
up a further batch reads only the buckets that the batch touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.staging import read_table, staged
from tessera.sources.store import scratch_path

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: The directory never exceeds 2^16 slots; fuller buckets then hold longer chains.
MAX_DEPTH = 16


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case and nothing else changed; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def _slot(key: Column) -> Column:
    return F.shiftrightunsigned(key, 64 - MAX_DEPTH).cast("int")


def bucket_directory(slot_rows: dict[int, int], bucket_rows: int) -> list[int]:
    """First slot of the bucket of each of the 2^MAX_DEPTH slots.

    Starts with one bucket and splits every bucket of more than ``bucket_rows``
    entries in two halves until none is overfull or it covers a single slot.
    """
    below = [0]
    for slot in range(1 << MAX_DEPTH):
        below.append(below[-1] + slot_rows.get(slot, 0))
    directory = [0] * (1 << MAX_DEPTH)
    buckets = [(0, 1 << MAX_DEPTH)]
    while buckets:
        first, width = buckets.pop()
        if width > 1 and below[first + width] - below[first] > bucket_rows:
            buckets += [(first, width // 2), (first + width // 2, width // 2)]
        else:
            directory[first : first + width] = [first] * width
    return directory


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 1_000_000) -> DataFrame:
    """Write the index of ``docs`` and return it: (bucket, key, text_sha256, keep_id, group_size).

    Grouping by key and text compares whole texts byte by byte. Copies within
    a task are merged before the shuffle, so a text that a third of all rows
    share reaches its owner as one row per task. ``keep_id`` is the largest id
    of the group (null only if all its ids are null).
    """
    spark = docs.sparkSession
    text = normalised(F.col(text_col))
    entries = (
        docs.select(F.col(id_col).alias("id"), text.alias("body"))
        .select("id", "body", F.xxhash64("body").alias("key"))
        .groupBy("key", "body")
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("key", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    entries = staged(entries, "dedup-entries")
    counts = entries.groupBy(_slot(F.col("key")).alias("slot")).count().collect()  # 2^MAX_DEPTH rows at most
    directory = bucket_directory({r["slot"]: r["count"] for r in counts}, bucket_rows)
    path = scratch_path(spark, "dedup-index")
    (
        entries.withColumn("slot", _slot(F.col("key")))
        .join(F.broadcast(spark.createDataFrame(list(enumerate(directory)), "slot int, bucket int")), "slot")
        .drop("slot")
        .repartitionByRange(len(set(directory)), "bucket")
        .sortWithinPartitions("bucket", "key")
        .write.partitionBy("bucket")
        .parquet(path)
    )
    schema = "key bigint, text_sha256 string, keep_id " + entries.schema["keep_id"].dataType.simpleString()
    return spark.read.schema(schema + ", group_size bigint, bucket int").parquet(path)


def look_up(docs: DataFrame, index: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` with its index entry: (id, keep_id, group_size, text_sha256).

    Rows whose text the index lacks have null ``keep_id`` and ``group_size``.
    """
    text = normalised(F.col(text_col))
    keyed = docs.select(F.col(id_col), text.alias("_body")).select(
        id_col, F.xxhash64("_body").alias("key"), F.sha2("_body", 256).alias("text_sha256")
    )
    entries = index.select("key", "text_sha256", "keep_id", "group_size")
    return keyed.join(entries, ["key", "text_sha256"], "left").select(id_col, "keep_id", "group_size", "text_sha256")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they differ in the case of A-Z at most. Null and empty
    texts form one group. Of equal texts the row with the largest id stays;
    rows that repeat with their id are all marked kept. Other columns of
    ``docs`` play no part, and an empty table gives an empty result.
    """
    found = look_up(docs, build_index(docs, id_col, text_col), id_col, text_col)
    return found.select(
        id_col, "keep_id", "group_size", F.col(id_col).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the largest id, as it was."""
    digest = max(docs.columns, key=len) + "_digest"  # longer than any column, so it clashes with none
    keepers = build_index(docs, id_col, text_col).select(
        F.col("keep_id").alias("_keep_id"), F.col("text_sha256").alias("_sha256")
    )
    keyed = docs.withColumn(digest, F.sha2(normalised(F.col(text_col)), 256))
    same = keyed[id_col].eqNullSafe(keepers["_keep_id"]) & (keyed[digest] == keepers["_sha256"])
    return keyed.join(keepers, same, "left_semi").dropDuplicates([id_col, digest]).drop(digest)


def document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are copies of another, over the table ``documents``."""
    return exact_duplicates(read_table(spark, tables, "documents"))
