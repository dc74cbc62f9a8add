"""Iterative graph algorithms as DataFrame loops.

Every iteration is a join and a partial aggregation; the state is cached while the
loop runs and written to the reliable checkpoint folder every few iterations, so a
lost executor recomputes at most a few steps and the plan never grows unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.session import checkpoint_root

CHECKPOINT_EVERY = 5


def _materialise(df: DataFrame, step: int) -> DataFrame:
    if step % CHECKPOINT_EVERY == 0:
        return reliable_checkpoint(df)
    return df.cache()


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder, computing the plan once (cached while writing)."""
    checkpoint_root(df.sparkSession)
    cached = df.cache()
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Least node (``label``) of each node's connected component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.  Labels start
    as the node itself; each round a node takes the least label among itself and its
    neighbours, then jumps to its label's label (pointer jumping), which shortens
    long chains geometrically.  The loop ends when no label changes.
    """
    und = (edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
           .distinct())
    und = _materialise(und, 0)
    all_nodes = (nodes.select("node").unionByName(und.select(F.col("src").alias("node"))).where(F.col("node").isNotNull())
                 .distinct())
    labels = _materialise(all_nodes.select("node", F.col("node").alias("label")), 0)
    step = 0
    while True:
        step += 1
        msgs = und.join(labels, und["src"] == labels["node"]).select(F.col("dst").alias("node"), "label")
        best = labels.unionByName(msgs).groupBy("node").agg(F.min("label").alias("label"))
        hop = best.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        jumped = (best.join(hop, best["label"] == hop["_n"], "left")
                  .select("node", F.least(F.col("label"), F.coalesce(F.col("_l"), F.col("label"))).alias("label")))
        jumped = _materialise(jumped, step)
        changed = (jumped.join(labels.select("node", F.col("label").alias("_old")), "node")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels.unpersist()
        labels = jumped
        if changed == 0:
            return labels


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``: the number of nodes sharing the label."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label")


PAGERANK_DAMPING = 0.85
PAGERANK_TOLERANCE = 1e-12


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = PAGERANK_DAMPING,
                      tol: float = PAGERANK_TOLERANCE, block: int = 10) -> DataFrame:
    """Fixed point of r(v) = (1-d)/N + d (sum_u r(u) w(u,v)/W(u) + sum_dangling r/N).

    ``nodes`` has ``node``; ``edges`` has undirected ``a``, ``b``, ``w``.  In an
    undirected graph a node without edges receives no flow, so every such node holds
    the same rank and their total follows a scalar recurrence computed on the driver.
    Iterations are chained lazily in blocks; each block ends with two reliable
    checkpoints whose L1 difference decides convergence.  Ranks sum to 1.
    """
    nodes = _materialise(nodes.select("node").where(F.col("node").isNotNull()).distinct(), 0)
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    directed = (edges.select(F.col("a").alias("src"), F.col("b").alias("dst"), "w")
                .unionByName(edges.select(F.col("b").alias("src"), F.col("a").alias("dst"), "w"))
                .where(F.col("src") != F.col("dst")))
    out_w = directed.groupBy("src").agg(F.sum("w").alias("w_out"))
    directed = _materialise(directed.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p")), 0)
    n_dangling = nodes.join(out_w.select(F.col("src").alias("node")), "node", "left_anti").count()

    def advance(ranks: DataFrame, lost: float) -> DataFrame:
        flow = (directed.join(ranks, directed["src"] == ranks["node"])
                .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("_in")))
        return (nodes.join(flow, "node", "left")
                .select("node", (F.lit((1 - damping) / n)
                                 + F.lit(damping) * (F.coalesce(F.col("_in"), F.lit(0.0)) + F.lit(lost / n))).alias("rank")))

    def next_lost(lost: float) -> float:
        return n_dangling * ((1 - damping) / n + damping * lost / n)

    ranks = reliable_checkpoint(nodes.select("node", F.lit(1.0 / n).alias("rank")))
    lost = n_dangling / n
    while True:
        for _ in range(block - 1):
            ranks, lost = advance(ranks, lost), next_lost(lost)
        previous = reliable_checkpoint(ranks)
        ranks, lost = advance(previous, lost), next_lost(lost)
        ranks = reliable_checkpoint(ranks)
        delta = (ranks.join(previous.select("node", F.col("rank").alias("_old")), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("_old")))).first()[0])
        if delta is None or delta < tol:
            return ranks
