"""Connected components by distributed label propagation.

Every round finds the smallest label near each node and gives it to the node and to
the node that it was labelled by.  So whole trees of labels join at once, and then
each label is followed once more, which halves the trees.  Chains of any order end after
a number of rounds that grows with the logarithm of their length.  All
work is joins and grouped minima, which combine within each task, so a node
with very many neighbours doesn't gather them in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.session import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``.

    A component is named by its smallest node.  Edges work in both directions;
    repeated edges and loops do no harm, and edges with a null end are dropped.
    Nodes without an edge are not in the result.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        # A written table cuts the lineage and survives lost executors, and its
        # known size lets Spark choose the next join.
        path = work_dir(spark, "components", fresh=True)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    both = stored(known.select("a", "b").union(known.select(F.col("b"), F.col("a"))).distinct())

    def with_next(labels: DataFrame) -> DataFrame:
        """``node, up, over``: each node's label and its label's label."""
        return stored(labels.join(labels.select(F.col("node").alias("up"), F.col("up").alias("over")), "up")
                      .select("node", "up", "over"))

    def state(labels: DataFrame) -> int:
        return labels.agg(F.bit_xor(F.xxhash64("node", "over"))).first()[0]

    labels = with_next(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("up")))
    before = state(labels)
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "over"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("over").alias("near")))
        lowered = labels.join(near, "node").select("node", "up", F.least("over", "near").alias("low"))
        labels = with_next(stored(lowered.select("node", "low").union(lowered.select("up", "low"))
                                  .groupBy("node").agg(F.min("low").alias("up"))))
        after = state(labels)
        if after == before:
            return labels.select("node", F.col("over").alias("component"))
        before = after
