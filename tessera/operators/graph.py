"""Citation-graph algorithms as iterated DataFrame joins and aggregates.

Nodes are integers; edges come from citation lines with both ends parsed as
64-bit integers. Each iteration is a join of the edge table with the current
node values followed by a grouped aggregate. Iteration results are written
to the shared checkpoint folder (every step or every few steps), so lineage
stays short and a lost executor only recomputes a bounded number of steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numbers import strict_int


def integer_edges(edges: DataFrame) -> DataFrame:
    """(src, dst) with both ends parsed as 64-bit integers; bad text fails the job."""
    return edges.select(
        strict_int("key", "bigint", "citing number").alias("src"),
        strict_int("value", "bigint", "cited number").alias("dst"),
    )


def graph_nodes(int_edges: DataFrame) -> DataFrame:
    """Every integer on either side of any edge, self-citations included."""
    return int_edges.select(F.col("src").alias("node")).union(int_edges.select(F.col("dst").alias("node"))).distinct()


def simple_edges(int_edges: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs without self-loops."""
    return int_edges.filter(F.col("src") != F.col("dst")).distinct()


def pagerank(
    int_edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 100_000, checkpoint_every: int = 4
) -> DataFrame:
    """PageRank with dangling mass spread evenly; ranks sum to 1.

    Writing the fixed point as r = c * s with s = 1 + d * A s, where A moves
    each node's value along its out-edges divided by its out-degree, separates
    the one global term (c, which absorbs the teleport and the dangling mass)
    from the local propagation. s is iterated until no node moves by more than
    ``tol`` relative; on an acyclic citation graph that happens after as many
    steps as its longest path. The ranks are s divided by its total.

    Steps between checkpoints are kept (memory, then disk) and computed by
    the next job that needs them; every ``checkpoint_every`` steps the values
    are written to the shared checkpoint folder, which bounds what a lost
    executor forces Spark to recompute, and the change of that step decides
    convergence. Each step keeps the previous value beside the new one for
    that measure. The edges are kept partitioned by source, so each step only
    moves node values. Ranks that still move after ``max_iter`` steps raise.
    """
    e = simple_edges(int_edges)
    out_deg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    weighted = e.join(out_deg, "src").select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("w")).checkpoint()
    partitions = int(int_edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weighted = weighted.repartition(partitions, "src").persist()
    s = graph_nodes(int_edges).select("node", F.lit(1.0).alias("s")).checkpoint()
    kept = []
    for step in range(1, max_iter + 1):
        flow = (
            weighted.join(s.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("w") * F.col("s")).alias("_in"))
        )
        new_s = F.lit(1.0) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))
        nxt = s.join(flow, "node", "left").select(
            "node", new_s.alias("s"), (F.abs(new_s - F.col("s")) / new_s).alias("_moved")
        )
        if step % checkpoint_every and step < max_iter:
            # Kept rows are filled by the next job that needs them; no job runs here.
            nxt = nxt.persist()
            kept.append(nxt)
            s = nxt.drop("_moved")
            continue
        nxt = nxt.checkpoint()
        for df in kept:
            df.unpersist()
        kept = []
        moved = nxt.agg(F.max("_moved")).first()[0]
        s = nxt.drop("_moved")
        if moved is None or moved <= tol:
            break
    else:
        raise RuntimeError(f"ranks still move after {max_iter} steps")
    weighted.unpersist()
    total = s.select(F.sum("s")).scalar()
    return s.select("node", (F.col("s") / total).alias("rank"))


def connected_components(int_edges: DataFrame, max_iter: int = 100_000) -> DataFrame:
    """Weakly connected components labelled by their least node.

    Each round takes the least label among a node's neighbours, then lets
    every node adopt its label's own label (pointer jumping), which shortens
    long chains quickly. Labels only decrease and stay inside the component,
    so the rounds stop when no label changes; each node carries its previous
    label through the aggregate, so spotting a change needs no extra join. A
    hub's many edges meet one label row per node, a join that adaptive
    execution splits when skewed. Labels that still change after ``max_iter``
    rounds raise.
    """
    e = simple_edges(int_edges)
    both = e.select("src", "dst").union(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    both = both.checkpoint()
    labels = graph_nodes(int_edges).select("node", F.col("node").alias("label")).checkpoint()
    for _ in range(max_iter):
        offered = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label", F.lit(None).cast("bigint").alias("_own")
        )
        own = labels.select("node", "label", F.col("label").alias("_own"))
        hooked = own.unionByName(offered).groupBy("node").agg(
            F.min("label").alias("label"), F.max("_own").alias("_old")
        )
        jumped = (
            hooked.join(hooked.select(F.col("node").alias("label"), F.col("label").alias("_ll")), "label", "left")
            .select("node", F.least("label", F.coalesce("_ll", "label")).alias("label"), "_old")
            .checkpoint()
        )
        changed = jumped.agg(F.max((F.col("label") != F.col("_old")).cast("int"))).first()[0]
        labels = jumped.drop("_old")
        if not changed:
            break
    else:
        raise RuntimeError(f"labels still change after {max_iter} rounds")
    return labels.select("node", F.col("label").alias("component"))


def two_hop_citers(int_edges: DataFrame) -> DataFrame:
    """Per cited node: distinct direct citers, and distinct citers within two hops.

    Two-hop paths w->u->v come from joining the edges on u; adaptive
    execution splits a heavily cited u across tasks. Paths and direct edges
    are made distinct per (w, v) before counting.
    """
    e = simple_edges(int_edges)
    direct = e.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("n_direct"))
    first = e.select(F.col("src").alias("w"), F.col("dst").alias("u"))
    second = e.select(F.col("src").alias("u"), F.col("dst").alias("v"))
    paths = first.join(second, "u").select("w", "v").filter(F.col("w") != F.col("v"))
    reach = paths.union(e.select(F.col("src").alias("w"), F.col("dst").alias("v"))).distinct()
    two = reach.groupBy(F.col("v").alias("node")).agg(F.count(F.lit(1)).alias("n_two_hop"))
    return direct.join(two, "node").select("node", "n_direct", "n_two_hop")
