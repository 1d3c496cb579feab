"""Connected components of a large graph, from joins and aggregations alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from gamepulse.llm.common import written


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); a component is named by its least node.

    Alternates two steps: every edge to a node that has smaller neighbours goes to the least of them instead,
    then each node's smaller neighbours are hung below the least one. Both keep what is connected, and a few
    rounds turn each component into a star. Edges live in written tables; one value per round, whether any
    edge moved, reaches the driver.
    """
    stars = written(edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "edges")
    moved = True
    while moved:
        below = stars.groupBy(F.col("a").alias("above")).agg(F.min("b").alias("least"))
        hung = (stars.select("a", "b").join(below, F.col("b") == F.col("above"), "left")
                .select("a", F.coalesce("least", "b").alias("b"), F.col("least").isNotNull().alias("moved"))
                .repartition("a").groupBy("a", "b").agg(F.bool_or("moved").alias("moved"))
                .withColumn("least", F.min("b").over(W.partitionBy("a"))))
        is_least = F.col("b") == F.col("least")
        stars = written(hung.select(F.when(is_least, F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"),
                                    (F.col("moved") | ~is_least).alias("moved")), "edges")
        moved = stars.agg(F.bool_or("moved")).first()[0]
    tops = stars.select("b").distinct()
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(tops.select(F.col("b").alias("node"), F.col("b").alias("component"))))
