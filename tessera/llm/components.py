"""Connected components of a link table, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked id with the smallest id it can reach.

    ``links`` has integer columns ``a`` and ``b``; the result has ``id`` and
    ``component``.  Each pass takes the smallest label among the neighbours and
    then jumps to that label's own label, so long chains close in few passes.
    Every pass is stored in the shared checkpoint folder, which keeps plans
    short and lets a lost executor re-read instead of recompute.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct())
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component"))
    while True:
        labels = cut_lineage(labels)
        near = (
            edges.join(labels.select(F.col("id").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("component").alias("near"))
        )
        closer = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("near"))
        jump = labels.select(F.col("id").alias("near"), F.col("component").alias("jump"))
        moved = cut_lineage(
            closer.join(jump, "near").select("id", F.least("near", "jump").alias("component"), (F.least("near", "jump") < F.col("component")).alias("moved"))
        )
        if moved.where("moved").isEmpty():
            return labels
        labels = moved.select("id", "component")
