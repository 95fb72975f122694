"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node reachable from it.

    ``links`` has two columns of one type, in either direction and with
    repeats allowed; links with a NULL end or from a node to itself add
    nothing.  Returns ``node`` and ``component``; nodes without a link are
    not in the result.

    Each round gives a node the smallest label among its neighbours and then
    that label's own label, so even long chains close in few rounds.  It
    stops when no label changes.  Rounds are checkpointed and joined by
    merging, so neither links nor labels pass through the driver or are
    computed twice.
    """
    a, b = links.columns
    one_way = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where(F.col("node") != F.col("other"))
    both = (
        one_way.unionByName(one_way.select(F.col("other").alias("node"), F.col("node").alias("other")))
        .distinct()
        .checkpoint()
    )
    labels = both.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "other").hint("merge"), "other").select("node", "component")
        least = labels.unionByName(near).groupBy("node").agg(F.min("component").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        before = labels.select("node", F.col("component").alias("before"))
        moved = (
            least.join(jump.hint("merge"), "component")
            .select("node", F.least("component", "further").alias("component"))
            .join(before.hint("merge"), "node")
            .select("node", "component", (F.col("component") != F.col("before")).alias("changed"))
            .checkpoint()
        )
        labels = moved.select("node", "component")
        if moved.where("changed").isEmpty():
            return labels
