"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.storage import stored


def _towards_least(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest of them all.

    ``edges`` has a > b. With ``larger``, each node moves its larger neighbours,
    which halves long chains; otherwise its smaller ones and itself.
    """
    links = edges.union(edges.select("b", "a")) if larger else edges
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(least, "a").withColumn("least", F.least("a", "least"))
    moved = joined.where("b > a").select("b", "least") if larger else joined.select("b", "least")
    if not larger:
        moved = moved.union(least)
    return moved.toDF("a", "b").where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every node that is in a link: the smallest id that it reaches.

    ``links`` has two comparable columns, in any order, repeats and links of a
    node to itself allowed. Alternates two rewritings of the edges until each
    node is linked to the smallest one of its component only; the number of
    rounds grows with the logarithm of the longest chain. A node with very many
    links costs one partial row per task in the aggregation, and adaptive
    execution splits its partition in the join.
    """
    a, b = links.columns
    edges = stored(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct())
    state = None
    while True:
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sums == state or not sums[0]:
            break
        state = sums
        edges = stored(_towards_least(_towards_least(edges, True), False))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
