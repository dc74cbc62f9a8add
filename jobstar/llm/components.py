"""Connected components of a sparse graph, with every round in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobstar.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node of its component, for each node of ``links``.

    ``links`` has ``src`` and ``dst``, read in both directions.  In each round a node takes
    the least label among its neighbours and then that label's own label, so long chains
    shorten geometrically.  Each round is written, so plans stay small and a lost executor
    repeats one round at most.
    """
    turned = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    edges = stored(links.select("src", "dst").unionByName(turned).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("least"))
                    .select("node", F.least("node", "least").alias("label"), F.lit(True).alias("moved")), "labels")
    while not labels.where("moved").isEmpty():
        near = (edges.join(labels.select(F.col("node").alias("dst"), "label"), "dst")
                .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("near")))
        best = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        further = labels.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = stored(best.join(further, "label").select("node", "old", F.least("label", "next").alias("label"))
                        .select("node", "label", (F.col("label") != F.col("old")).alias("moved")), "labels")
    return labels.select("node", "label")
