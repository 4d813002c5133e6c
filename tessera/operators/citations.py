"""Operators over citation edge lists kept as comma-separated text lines.

A citation line is 'CITING,CITED'. Lines are cut at the first separator into
``key`` (the citing patent) and ``value`` (the cited one) with nothing trimmed
or unquoted, so a header line '"CITING","CITED"' is just another record until
:func:`drop_header_rows` removes it.

Citations are skewed: a few patents take a large share of all lines. Every
count below is a hash aggregate with a map-side partial step, so a hot patent
is pre-counted on every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.keys import cut_at_first
from tessera.functions.numbers import check, is_signed_int, strict_int

HEADER_MARKER = "CITING"


def cut_lines(lines: DataFrame, sep: str = ",", line: str = "line") -> DataFrame:
    """Add ``key`` and ``value``: the line cut at its first ``sep`` ('' when absent)."""
    key, value = cut_at_first(F.col(line), sep)
    return lines.withColumn("key", key).withColumn("value", value)


def swap_key_value(edges: DataFrame) -> DataFrame:
    """Reverse every edge: the value becomes the key and the key the value."""
    others = [c for c in edges.columns if c not in ("key", "value")]
    return edges.select(*others, F.col("value").alias("key"), F.col("key").alias("value"))


def drop_header_rows(edges: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Drop every record whose key contains ``marker`` (case-sensitive, anywhere)."""
    return edges.filter(~F.col("key").contains(marker))


def cited_int(value: Column | str = "value", type_name: str = "int") -> Column:
    """The cited field as an integer; bad text fails the job."""
    return strict_int(value, type_name, "cited number")


def cast_values_to_int(edges: DataFrame) -> DataFrame:
    """Replace ``value`` by ``cited``, its strict 32-bit integer reading.

    The check is a filter, so bad text fails the job even when a later step
    does not read ``cited``.
    """
    others = [c for c in edges.columns if c != "value"]
    bad = F.concat(F.lit("not a int cited number: '"), F.col("value"), F.lit("'"))
    checked = edges.filter(check(is_signed_int("value", "int"), bad))
    return checked.select(*others, F.col("value").try_cast("int").alias("cited"))


def citation_counts(edges: DataFrame) -> DataFrame:
    """(cited INT, n_citations BIGINT): lines per cited integer, repeats counted.

    '07' and '7' are the same item. Header rows must already be gone.
    """
    return edges.groupBy(cited_int("value").alias("cited")).agg(F.count(F.lit(1)).alias("n_citations"))


def citation_histogram(counts: DataFrame, count_col: str = "n_citations") -> DataFrame:
    """How many items have each count: (count, n_items)."""
    return counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("n_items"))


def citing_counts(edges: DataFrame) -> DataFrame:
    """(citing STRING, n_cited BIGINT): lines per citing key, exact text, values not parsed."""
    return edges.groupBy(F.col("key").alias("citing")).agg(F.count(F.lit(1)).alias("n_cited"))


def distinct_citation_counts(edges: DataFrame) -> DataFrame:
    """Distinct citing keys per cited integer; repeated lines count once.

    Two aggregation steps instead of a distinct aggregate: first one row per
    (cited, key), then a count per cited. Both steps combine map-side.
    """
    pairs = edges.select(cited_int("value").alias("cited"), "key").distinct()
    return pairs.groupBy("cited").agg(F.count(F.lit(1)).alias("n_citing"))


def approx_distinct_citers(edges: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct citing keys per cited integer.

    A DataSketches HLL sketch per cited patent, merged map-side, so the work
    per patent does not grow with its number of lines. While a patent has few
    citers the sketch keeps a list of hashed keys, which is exact in
    practice; past that it switches to 2^lg_k registers (about 0.8% relative
    error at the default).
    """
    return edges.groupBy(cited_int("value").alias("cited")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("key", lg_k)).cast("double").alias("est_citing")
    )


def heavy_cited(edges: DataFrame, share: float = 0.001) -> DataFrame:
    """Cited integers holding at least ``share`` of all lines, with their counts.

    The counts are exact (a partial hash aggregate), which meets any
    approximate bound; the line total is a scalar subquery, not a join.
    """
    counts = citation_counts(edges)
    total = edges.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("n_citations") >= F.lit(share) * total).select(
        "cited", F.col("n_citations").alias("est_count")
    )


def duplicate_edges(edges: DataFrame) -> DataFrame:
    """Edges (exact key and value text) occurring at least twice, with their count."""
    return (
        edges.groupBy(F.col("key").alias("citing"), F.col("value").alias("cited"))
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def inverted_index(edges: DataFrame, sep: str = ",") -> DataFrame:
    """(cited, citing_list): every key carrying each value, sorted by bytes, joined by ``sep``.

    Repeats stay, empty keys are removed. Keys are first counted per
    (value, key), so a list is built from distinct keys with multiplicities
    and repeated lines never travel twice; the sorted list is then expanded.
    """
    per_pair = edges.groupBy("value", "key").agg(F.count(F.lit(1)).alias("n"))
    return index_from_pair_counts(per_pair, sep)


def index_from_pair_counts(per_pair: DataFrame, sep: str = ",") -> DataFrame:
    """Inverted index rows from (value, key, n) line counts; see :func:`inverted_index`."""
    lists = per_pair.groupBy("value").agg(
        F.sort_array(F.collect_list(F.struct(F.col("key").alias("k"), F.col("n").alias("n")))).alias("ks")
    )
    kept = F.filter("ks", lambda x: x["k"] != F.lit(""))
    expanded = F.flatten(F.transform(kept, lambda x: F.array_repeat(x["k"], x["n"].cast("int"))))
    return lists.select(F.col("value").alias("cited"), F.array_join(expanded, sep).alias("citing_list"))


def inverted_index_blocks(edges: DataFrame, block_size: int = 128, sep: str = ",") -> DataFrame:
    """The inverted index in blocks: (cited, block_no, first_citing, last_citing, n_citing, citing_list).

    Every value's keys, sorted by bytes with repeats kept and empty ones removed,
    are cut into blocks of ``block_size``; a search reads only the blocks whose
    first and last key enclose it. Keys are placed by a range partitioning over
    (value, key), so those of a hot value are sorted and counted by many tasks.
    Only a value that began in an earlier partition needs to know how many keys
    came before, which is one value per partition at most.
    """
    counts = edges.filter(F.col("key") != "").groupBy("value", "key").agg(F.count(F.lit(1)).alias("n"))
    # Range bounds are sampled and can differ between runs, so the placed rows are written once.
    counts = counts.repartitionByRange("value", "key").withColumn("_part", F.spark_partition_id()).checkpoint()
    parts = counts.groupBy("value", "_part").agg(F.sum("n").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("value").orderBy("_part")) - F.col("_n")
    parts = parts.select("value", "_part", before.alias("_before")).filter("_before > 0")
    within = F.sum("n").over(Window.partitionBy("value", "_part").orderBy("key")) - F.col("n")
    placed = counts.withColumn("_at", within).join(F.broadcast(parts), ["value", "_part"], "left")
    placed = placed.withColumn("_at", F.col("_at") + F.coalesce("_before", F.lit(0)))
    # A key that is repeated often can fill several blocks.
    placed = placed.withColumn("block_no", F.explode(F.expr(f"sequence(_at div {block_size}, (_at + n - 1) div {block_size})")))
    inside = F.expr(f"least(_at + n, (block_no + 1) * {block_size}) - greatest(_at, block_no * {block_size})")
    blocks = placed.groupBy("value", "block_no").agg(
        F.min("key").alias("first_citing"),
        F.max("key").alias("last_citing"),
        F.sum(inside).alias("n_citing"),
        F.sort_array(F.collect_list(F.struct("key", inside.cast("int").alias("n")))).alias("_keys"),
    )
    keys = F.flatten(F.transform("_keys", lambda x: F.array_repeat(x["key"], x["n"])))
    return blocks.select(
        F.col("value").alias("cited"), "block_no", "first_citing", "last_citing", "n_citing", F.array_join(keys, sep).alias("citing_list")
    )


def cocitation_pairs(edges: DataFrame, min_count: int = 2) -> DataFrame:
    """Pairs of cited integers cited together by at least ``min_count`` citing keys.

    Edges are made distinct first. A cited item with fewer than ``min_count``
    distinct citers cannot reach ``min_count`` in any pair, so it is dropped
    before pairs are formed. Each citing key then sends an item the list of
    those after it, ordered from the least cited to the most, so a pair crosses
    the network as one number, and a hub only counts its pairs with greater hubs.
    The pair count per citing key is the square of its remaining out-degree,
    which the data bounds to a few hundred lines.
    """
    distinct = edges.select("key", cited_int("value").alias("cited")).filter(F.col("key").isNotNull()).distinct()
    support = distinct.groupBy("cited").agg(F.count(F.lit(1)).alias("_support")).filter(F.col("_support") >= min_count)
    item = F.struct("_support", "cited")
    sets = distinct.join(support, "cited").groupBy("key").agg(F.sort_array(F.collect_list(item))["cited"].alias("_set"))
    items = sets.select("_set", F.posexplode("_set").alias("_at", "_a"))
    later = items.select("_a", F.slice("_set", F.col("_at") + 2, F.size("_set")).alias("_later")).filter(F.size("_later") > 0)
    # With a number of partitions given, Spark does not merge them by the size of the lists, which their pairs far exceed.
    partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = later.repartition(partitions, "_a").select("_a", F.explode("_later").alias("_b"))
    counts = pairs.groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("n_citing")).filter(F.col("n_citing") >= min_count)
    return counts.select(F.least("_a", "_b").alias("cited_a"), F.greatest("_a", "_b").alias("cited_b"), "n_citing")


def citation_gap_histogram(edges: DataFrame, bucket: int = 100_000) -> DataFrame:
    """How far apart citing and cited patent numbers lie: lines per gap bucket.

    Patent numbers grow over time, so citing minus cited is a proxy for the
    age of the cited work. ``gap_bucket`` is the gap floored to a multiple of
    ``bucket``; both numbers are parsed as 64-bit integers (bad text fails the
    job). Self-citations fall in bucket 0; repeats count each time.
    """
    src = strict_int("key", "bigint", "citing number")
    dst = strict_int("value", "bigint", "cited number")
    gap = src - dst
    return edges.groupBy((gap - F.pmod(gap, F.lit(bucket).cast("bigint"))).alias("gap_bucket")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def line_problem(line: str = "line", sep: str = ",", marker: str = HEADER_MARKER) -> Column:
    """First failing rule of a citation line: header, no_separator, bad_cited, or NULL."""
    key, value = cut_at_first(F.col(line), sep)
    return (
        F.when(key.contains(marker), F.lit("header"))
        .when(F.instr(F.col(line), sep) == 0, F.lit("no_separator"))
        .when(~F.coalesce(is_signed_int(value, "int"), F.lit(False)), F.lit("bad_cited"))
    )


def sample_edges(
    edges: DataFrame, fraction: float = 0.01, seed: int = 42, line_id: Sequence[str] = ("file", "byte_offset")
) -> DataFrame:
    """Keep each line independently with probability ``fraction``.

    A hash of the seed and the columns that identify a line decides, so the
    same lines are kept however the table is split into files and tasks.
    """
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *line_id), 11)
    return edges.filter(draw < F.lit(fraction) * F.lit(float(1 << 53)))
