"""Connected components of links between ids, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.llm.storage import stored


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Links neighbours of each id to the smallest of them: the larger ones, or all others and the id."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if large else edges
    least = both.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("least")).withColumn("least", F.least("_a", "least"))
    moved = both.join(least, F.col("a") == F.col("_a"))
    if large:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").distinct()


def _flat(edges: DataFrame) -> bool:
    """Whether every id links to one other at most, which links no further."""
    ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.lit(None).cast("long").alias("b")))
    seen = ends.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most"), (F.count(F.lit(1)) > F.count("b")).alias("root"))
    return seen.where("least <> most OR (root AND least IS NOT NULL)").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); a component is named by its smallest id.

    Every step writes its links to the shared checkpoint folder. Ids with many links are summed up
    before they are shuffled. The number of steps grows with the logarithm of the longest path.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _flat(edges):
        edges = stored(_star(_star(edges, large=True), large=False), "links")
    return edges.unionByName(edges.select(F.col("b").alias("a"), "b").distinct()).toDF("id", "component")
