"""Near-duplicate documents by an exact Jaccard join over word n-grams.

A document is the set of its n-grams. Sets that differ in few members are found
by pigeonhole: the universe of n-grams is cut into segments, more of them than
two similar sets can differ in, so at least one segment holds the same members
in both. Every set is indexed by its subsets of single segments.

Each segment gets what it costs to search. Subsets made of frequent n-grams, as
passages that many documents share leave them, are skipped as far as the
pigeonhole count allows, and rare ones are indexed as they are. The few
n-grams of short documents make subsets too coarse for that; they are indexed
with their one-deletion neighbourhood, which also finds subsets that differ in
one member, so half as many segments do.

Sets with an indexed subset in common are compared exactly. Within a group
first everything is compared with its most central member, and only sets that
this leaves in different components are compared with each other, so a group of
thousands of near copies costs about one comparison each and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.hash_counts import CHUNKS, HashCounts, slots, total_counts
from tessera.llm.staging import read_table, staged
from tessera.operators.graph import connected_components

_SHORT = 15  # sets up to this size are indexed with one-deletion neighbourhoods
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)
#: 512 parity bits per set; two sets differ in at least as many members as their sketches do in bits.
_SKETCH = [f"s{i}" for i in range(8)]


def words_of(text: str) -> list[bytes]:
    """Runs of characters other than ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def _mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    values ^= values >> _SHIFT
    return values * _MIX


def shingle_hashes(text: str, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams; a shorter text is one n-gram, an empty one none."""
    words = words_of(text)
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    if not width:
        return codes
    grams = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        grams = _mixed(grams + codes[i : i + len(grams)])
    return np.unique(grams)


def bands_of(size: int, percent: int) -> list[tuple[int, int]]:
    """(largest smaller set, most members that differ) of each size band in which a set is indexed.

    A band holds the pairs whose smaller set has up to twice the size of the
    band below. A set also joins the band below if a partner there can be
    similar to it. Pairs of sets in which no member can differ are equal and
    need no index.
    """
    found, top = [], 3
    while True:
        below, top = top, 2 * top + 1
        if size * percent <= 100 * top and size > below:
            found.append((top, min(size, top) * (100 - percent) // percent))
        if top >= size:
            return [b for b in found if b[1]]


def segment_keys(grams: np.ndarray, counters: np.ndarray, percent: int) -> np.ndarray:
    """Index keys of a set in all its bands; similar sets share at least one."""
    keys = []
    for top, differ in bands_of(len(grams), percent):
        most = top * (100 - percent) // percent
        short = top <= _SHORT
        segments = most // 2 + 1 if short else most + most // 3 + 1
        # Hashes are sorted, so each segment is one run of them.
        segment = (grams >> _SHIFT) * np.uint64(segments) >> _SHIFT
        starts = np.flatnonzero(np.diff(segment, prepend=np.uint64(segments)))
        members = _mixed(grams ^ np.uint64(top))
        subsets = np.add.reduceat(members, starts)
        place = _mixed(segment[starts] + np.uint64(top) * _SHIFT)
        empty = np.setdiff1d(np.arange(segments, dtype=np.uint64), segment[starts])
        empty = _mixed(empty + np.uint64(top) * _SHIFT)
        if short:
            lengths = np.diff(np.append(starts, len(grams)))
            without = np.repeat(subsets, lengths) - members + np.repeat(place, lengths)
            keys += [subsets + place, without, empty]
            continue
        rarity = np.minimum.reduceat(counters[slots(grams)], starts)
        order = np.lexsort((subsets + place, rarity))[: differ + 1]
        keys += [(subsets + place)[order], empty[: max(0, differ + 1 - len(order))]]
    return np.unique(np.concatenate(keys)).view(np.int64) if keys else np.zeros(0, np.int64)


def _sketch(grams: np.ndarray) -> list[int]:
    odd = np.bincount((grams >> np.uint64(55)).astype(np.int64), minlength=512) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).tolist()


def _describe(docs: DataFrame, width: int) -> DataFrame:
    """One row per document with size, fingerprint and sketch of its set, and rows that count n-grams by hash."""
    columns = ["id", "n_shingles", "sum", "xor", *_SKETCH]

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = HashCounts()
        for frame in frames:
            rows, waiting = [], [np.zeros(0, np.uint64)]
            for doc, text in zip(frame["id"], frame["text"]):
                grams = shingle_hashes(text, width)
                waiting.append(grams)
                prints = [int(f(_mixed(grams ^ _MIX))) - (1 << 63) for f in (np.sum, np.bitwise_xor.reduce)] if len(grams) else [0, 0]
                rows.append((doc, len(grams), *prints, *_sketch(grams)))
            seen.add(np.concatenate(waiting))
            yield pd.DataFrame(rows, columns=columns).assign(chunk=None, counts=None)
        yield seen.chunks().reindex(columns=[*columns, "chunk", "counts"])

    return docs.mapInPandas(describe, " bigint, ".join(columns) + f" bigint, {CHUNKS}")


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The (a, b) of ``pairs`` whose n-gram sets are similar, compared word by word."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, first = None, set()
        for frame in frames:
            keep = []
            for a, left, right in zip(frame["a"], frame["text_a"], frame["text_b"]):
                if a != last:
                    last, first = a, _shingles(left, width)
                second = _shingles(right, width)
                common = len(first & second)
                keep.append(100 * common >= percent * (len(first) + len(second) - common))
            yield frame.loc[keep, ["a", "b"]]

    both = pairs.join(texts.toDF("b", "text_b"), "b").join(texts.toDF("a", "text_a"), "a")
    return both.select("a", "b", "text_a", "text_b").mapInPandas(compare, "a bigint, b bigint")


def _shingles(text: str, width: int) -> set[tuple[bytes, ...]]:
    words = words_of(text)
    width = min(width, len(words))
    return set(zip(*(words[i:] for i in range(width)))) if width else set()


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row of ``docs``: id, n_shingles and component_id, the least id it is linked to over any number of links.

    Two documents link if their sets of ``width``-word n-grams have a Jaccard
    similarity of ``percent`` or more. A text of fewer words is one n-gram.
    Null and empty texts have no n-grams and link with nothing. Ids are
    integers; rows with a null id get a null component, and rows that repeat
    an id belong to one document.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    described = staged(_describe(texts, width), "shingle-sets")
    sizes = described.filter("chunk is null").drop("chunk", "counts")
    # Documents with equal sets are one class, which its least id stands for.
    classes = sizes.filter("n_shingles > 0 and id is not null").groupBy("n_shingles", "sum", "xor").agg(F.min("id").alias("set_id"))
    classes = staged(classes, "shingle-classes")
    counters = docs.sparkSession.sparkContext.broadcast(total_counts(described.filter("chunk is not null").select("chunk", "counts")))

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            keys = [segment_keys(shingle_hashes(t, width), counters.value, percent) for t in frame["text"]]
            yield pd.DataFrame({"set_id": frame["id"], "keys": keys})

    keyed = texts.filter("id is not null").mapInPandas(index, "set_id bigint, keys array<bigint>")
    entries = keyed.join(classes.select("set_id"), "set_id", "left_semi").select("set_id", F.explode("keys").alias("key"))
    groups = _led_by_centre(entries)
    candidates = groups.select(F.col("set_id").alias("id")).distinct()
    texts = staged(texts.join(candidates, "id", "left_semi").groupBy("id").agg(F.max("text").alias("text")), "candidate-texts")

    # The leader with most subsets in common comes first; it settles nearly all sets.
    stars = groups.filter("leader != set_id").groupBy(F.col("leader").alias("a"), F.col("set_id").alias("b")).count()
    pairs = stars.groupBy("b").agg(F.max_by("a", F.struct("count", -F.col("a"))).alias("a")).select("a", "b")
    component = texts.select(F.col("id").alias("set_id"), F.col("id").alias("component"))
    tested = None
    for step in ("best", "leader", "open"):
        if step == "leader":
            pairs = _across(stars, component).join(tested, ["a", "b"], "left_anti")
        elif step == "open":
            tested = tested.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            pairs = _open_pairs(groups, component, sizes, percent).join(tested, ["a", "b"], "left_anti")
        pairs = staged(pairs, f"{step}-pairs")
        tested = tested.union(pairs) if tested else pairs
        component = staged(_linked(component, staged(_similar(pairs, texts, width, percent), "links")), "set-components")
    named = classes.join(component, "set_id", "left").select(
        "n_shingles", "sum", "xor", F.coalesce("component", "set_id").alias("component_id")
    )
    return sizes.join(named, ["n_shingles", "sum", "xor"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _led_by_centre(entries: DataFrame) -> DataFrame:
    """(key, set_id, leader) of all subsets that several sets have; the leader is the most central of them.

    Central is what meets most other sets over all its subsets. Among near copies
    of one text that is a copy with few changes, which more of them are similar to
    than to any other, and it leads nearly all subsets of the group.
    """
    group = Window.partitionBy("key")
    several = F.min("set_id").over(group) < F.max("set_id").over(group)
    sized = entries.select("key", "set_id", F.count("*").over(group).alias("size"), several.alias("several"))
    shared = staged(sized.filter("several").drop("several"), "shared-subsets")
    met = shared.groupBy("set_id").agg(F.sum("size").alias("met"))
    leader = F.max_by("set_id", F.struct("met", -F.col("set_id"))).over(group)
    return staged(shared.join(met, "set_id").select("key", "set_id", leader.alias("leader")), "led-subsets")


def _across(pairs: DataFrame, component: DataFrame) -> DataFrame:
    """The pairs whose ends are not in one component yet."""
    return _ends(pairs, component).select("a", "b")


def _ends(pairs: DataFrame, component: DataFrame) -> DataFrame:
    """``pairs`` with the components of both ends (src, dst) where they differ."""
    ends = pairs.join(component.toDF("a", "src"), "a").join(component.toDF("b", "dst"), "b")
    return ends.filter("src != dst")


def _linked(component: DataFrame, links: DataFrame) -> DataFrame:
    """The components once ``links`` join them up; whole components are followed, not their members."""
    merged = connected_components(_ends(links, component).select("src", "dst").distinct()).toDF("component", "_merged")
    return component.join(merged, "component", "left").select("set_id", F.coalesce("_merged", "component").alias("component"))


def _open_pairs(groups: DataFrame, component: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that share a subset but no component, and may be similar by size and sketch.

    Similar sets share many subsets. Subsets with the same leader are
    taken together, so that a pair is not met once for each of them.
    """
    members = groups.join(component, "set_id").groupBy("leader", "set_id", "component").agg(F.collect_list("key").alias("keys"))
    several = members.groupBy("leader").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    members = members.join(several.select("leader"), "leader", "left_semi")
    a = members.join(sizes.selectExpr("id as set_id", "n_shingles as n", *_SKETCH), "set_id")
    b = a.toDF(*(f"b_{c}" for c in a.columns))
    apart = " + ".join(f"bit_count({s} ^ b_{s})" for s in _SKETCH)
    # Similar sets share percent / (100 + percent) of both sizes at least, and differ in the rest.
    may = F.expr(f"leader = b_leader and set_id < b_set_id and component != b_component and {apart} <= (n + b_n) * {100 - percent} div {100 + percent}")
    may &= F.expr(f"100 * least(n, b_n) >= {percent} * greatest(n, b_n) and arrays_overlap(keys, b_keys)")
    return a.join(b, may).selectExpr("set_id as a", "b_set_id as b").distinct()


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the least id."""
    groups = near_duplicate_groups(docs, width, percent)
    dropped = groups.filter("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word n-grams, similarity 0.8."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))
