"""How far a patent's influence reaches through chains of citations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.store import scratch_path, written

_SKETCHED = "node INT, sketch BINARY, seen BIGINT, awaited BIGINT"


def _received(passed: DataFrame, *sums: str) -> DataFrame:
    """Per ``node`` one sketch of all ``citer`` numbers and of everything in the ``sketch`` that came with them."""
    citers = F.hll_union(F.hll_union_agg("sketch"), F.hll_sketch_agg("citer"))
    return passed.groupBy("node").agg(citers.alias("sketch"), *[F.sum(c).alias(c) for c in sums])


def _circling(links: DataFrame, nodes: DataFrame, begun: DataFrame) -> DataFrame:
    """(node, sketch) of ``nodes`` that wait for each other; ``begun`` holds what others have passed to them."""
    inside = links.join(nodes.toDF("citing"), "citing", "left_semi").toDF("citer", "node").persist()
    sketches, total = begun.select("node", "sketch"), None
    while True:
        passed = inside.join(sketches.toDF("citer", "sketch"), "citer", "left").select("node", "citer", "sketch")
        kept = sketches.select("node", F.lit(None).cast("int").alias("citer"), "sketch")
        sketches = written(_received(passed.union(kept)), "reach-circles")
        before, total = total, sketches.agg(F.sum(F.hll_sketch_estimate("sketch"))).first()[0]
        if total == before:
            inside.unpersist()
            return sketches


def citation_reach(numbers: DataFrame) -> DataFrame:
    """(patent, est_reach): about how many other patents cite a patent directly or through others.

    Each patent has a mergeable sketch of the patents that build on it, with a
    standard error of 1.6%; counts of up to a few hundred are practically exact.
    It passes the sketch on once those of all its citers have arrived, so a link
    is used once, and there are as many steps as links in the longest chain.
    Patents on circles of citations, and those they build on, would wait for
    ever; they exchange sketches until none grows. Self-citations and repeated
    ones do not count. Every step is a written table, so a lost executor repeats
    one step at most.
    """
    spark = numbers.sparkSession
    links = written(numbers.filter("citing != cited").distinct(), "reach-links")
    awaited = links.groupBy(F.col("cited").alias("node")).agg(F.count(F.lit(1)).alias("awaited")).persist()
    one, no_sketch = F.lit(1).cast("bigint").alias("seen"), F.lit(None).cast("binary").alias("sketch")
    first = links.join(awaited.withColumnRenamed("node", "citing"), "citing", "left_anti")
    arrived = first.select(F.col("cited").alias("node"), F.col("citing").alias("citer"), no_sketch, one)
    path, step = scratch_path(spark, "reach"), 0
    while True:
        _received(arrived, "seen").join(awaited, "node").select("node", "sketch", "seen", "awaited").write.parquet(f"{path}/step={step}")
        received = spark.read.schema(_SKETCHED).parquet(f"{path}/step={step}")
        complete, begun = received.filter("seen = awaited"), received.filter("seen < awaited")
        if complete.isEmpty():
            break
        passed = complete.withColumnRenamed("node", "citing").join(links, "citing")
        passed = passed.select(F.col("cited").alias("node"), F.col("citing").alias("citer"), "sketch", one)
        arrived = passed.union(begun.select("node", F.lit(None).cast("int"), "sketch", "seen"))
        step += 1
    reached = spark.read.schema(_SKETCHED).parquet(f"{path}/step=*").filter("seen = awaited").select("node", "sketch")
    waiting = awaited.join(reached, "node", "left_anti").select("node")
    if not waiting.isEmpty():
        reached = reached.union(_circling(links, waiting, begun))
    awaited.unpersist()
    # A patent on a circle builds on itself: every patent is added to its own sketch and taken off the count.
    others = F.hll_sketch_estimate(F.hll_union(F.hll_union_agg("sketch"), F.hll_sketch_agg("node"))) - 1
    return reached.groupBy("node").agg(others.cast("double").alias("est_reach")).withColumnRenamed("node", "patent")
