"""How ideas travel through the citation network: the number of citation paths through every link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.store import path_exists, scratch_path

_COUNTED = "forward BOOLEAN, node INT, n_paths DOUBLE, seen BIGINT, awaited BIGINT"


def older_links(numbers: DataFrame) -> DataFrame:
    """Distinct (citing, cited) whose cited number is the smaller one; they form no cycles."""
    return numbers.filter("cited < citing").distinct()


def _node_paths(links: DataFrame) -> DataFrame:
    """(forward, node, n_paths): paths from any start to a node, or without ``forward`` from it to any end.

    Counts travel along the links. A patent passes its own on once it has
    received those of all its links, so every link is used once, and there are
    as many steps as links in the longest path. Both directions share the
    steps. Each step is a written table: a lost executor repeats one step, and
    the file size of what is passed on decides whether it is broadcast.
    """
    spark = links.sparkSession
    forth = links.select(F.lit(True).alias("forward"), F.col("citing").alias("node"), F.col("cited").alias("next"))
    back = links.select(F.lit(False).alias("forward"), F.col("cited").alias("node"), F.col("citing").alias("next"))
    ways = forth.union(back)
    awaited = ways.groupBy("forward", "next").agg(F.count(F.lit(1)).alias("awaited"))
    ways = ways.join(awaited, ["forward", "next"]).persist()
    path, step = scratch_path(spark, "citation-paths"), 0
    first = ways.select("forward", "node").distinct()
    first = first.join(awaited.withColumnRenamed("next", "node"), ["forward", "node"], "left_anti")
    counted = first.select("forward", "node", F.lit(1.0).alias("n_paths"), F.lit(0).alias("seen"), F.lit(0).alias("awaited"))

    def part(complete: bool) -> DataFrame:
        folder = f"{path}/step={step}/complete={str(complete).lower()}"
        return spark.read.schema(_COUNTED).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], _COUNTED)

    while True:
        counted.withColumn("complete", F.col("seen") == F.col("awaited")).write.partitionBy("complete").parquet(f"{path}/step={step}")
        if not path_exists(spark, f"{path}/step={step}/complete=true"):
            break
        passed = part(True).select("forward", "node", "n_paths").join(ways, ["forward", "node"])
        received = passed.select("forward", F.col("next").alias("node"), "n_paths", F.lit(1).alias("seen"), "awaited")
        counted = part(False).union(received).groupBy("forward", "node", "awaited")
        counted = counted.agg(F.sum("n_paths").alias("n_paths"), F.sum("seen").alias("seen"))
        step += 1
    ways.unpersist()
    if not step:
        return spark.createDataFrame([], _COUNTED)
    return spark.read.schema(_COUNTED).option("basePath", path).parquet(f"{path}/step=*/complete=true")


def path_weights(numbers: DataFrame) -> DataFrame:
    """(citing, cited, n_paths) of every link to an older patent.

    ``n_paths`` counts the paths that use the link, out of all that lead from a
    patent nobody cites to one that cites nothing older. It is the number of
    paths that arrive at the citing patent times the number that leave the cited
    one; exact up to 2^53. Repeated citations count once.
    """
    links = older_links(numbers)
    paths = _node_paths(links)
    arriving = paths.filter("forward").select(F.col("node").alias("citing"), F.col("n_paths").alias("_to"))
    leaving = paths.filter("not forward").select(F.col("node").alias("cited"), F.col("n_paths").alias("_from"))
    return links.join(arriving, "citing").join(leaving, "cited").select("citing", "cited", (F.col("_to") * F.col("_from")).alias("n_paths"))
