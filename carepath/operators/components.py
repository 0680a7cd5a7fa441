"""Connected components of a graph given as an edge table.

Alternates two steps until the edges stop changing: the large-star step links
every larger neighbour of a vertex to the smallest vertex around it, the
small-star step does the same for the vertex and its smaller neighbours. Both
re-point whole neighbourhoods, so a chain of any length and order shrinks to a
star in a number of rounds that grows with the logarithm of its length. Each
round is a few aggregations and one join over the edges, written to the shared
checkpoint folder to keep the lineage short; nothing but two numbers per round
reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.sources.workspace import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    return (both.where("b > a").join(smallest, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    return (down.join(smallest, "a")
            .select(F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                                      F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                    .alias("e")).select("e.*").where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component): for every vertex with an edge to another one, the
    smallest vertex it can reach. ``edges`` has two columns of one ordered
    type; direction, repeats, loops and rows with a NULL do not matter."""
    a, b = edges.columns
    current = materialize(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
                          .where("a != b").distinct(), "components")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state[0] == 0 or state == before:
            return current.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        before = state
        current = materialize(_small_star(_large_star(current)), "components")
