"""Connected components of a link table, by repeated minimum labels with pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a``, ``b``) with its component's smallest node.

    Returns ``node``, ``component``. Each pass takes the smallest label among a node's
    neighbours, then follows labels one step further, so long chains halve per pass. The
    labels are aggregated before they are shuffled, which keeps a hub cheap. Every pass is
    written to the shared folder: a lost executor costs a re-read, not the passes before.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(both.where("a <> b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        target = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        lower = lower.join(target, "next", "left").select("node", "old", F.least("next", "beyond").alias("component"))
        lower = materialize(lower, "labels")
        labels = lower.select("node", "component")
        if lower.where("component <> old").isEmpty():
            return labels
