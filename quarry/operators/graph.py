"""Connected components of an undirected graph given as an edge list.

Alternating star operations: a *large* star links every larger neighbour of a
vertex to the vertex's smallest neighbour, a *small* star does the same for
the smaller ones.  Both keep the components and pull each component towards a
star around its smallest vertex, in a number of rounds that grows with the
logarithm of the component's size, also for long chains.  Every round is
written to the shared checkpoint folder, which cuts the lineage.

Callers should feed *star* edges (each member of a group linked to one member)
rather than all pairs of a group: the components are the same and the edge
count stays linear in the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import scratch_path


def _link_to_smallest(edges: DataFrame) -> DataFrame:
    """For edges (src, dst): link each dst to the smallest of src and its dsts."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_min"))
    return (
        edges.join(smallest, "src")
        .select(F.col("dst").alias("src"), F.least("_min", "src").alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("_min"))
    return (
        both.join(smallest, "src")
        .where(F.col("dst") > F.col("src"))
        .select(F.col("dst").alias("src"), F.least("_min", "src").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    own = edges.groupBy("src").agg(F.min("dst").alias("dst"))
    return _link_to_smallest(edges).unionByName(own).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``vertex, component`` for every vertex; ``component`` is the smallest
    vertex reachable from it.  ``vertices`` has a ``vertex`` column and
    ``edges`` has ``src`` and ``dst``; vertices named only by edges are added."""
    spark = vertices.sparkSession
    src, dst = F.greatest("src", "dst"), F.least("src", "dst")
    links = edges.select(src.alias("src"), dst.alias("dst")).where("src != dst").distinct()
    before = None
    while True:
        path = scratch_path(spark, "components")
        links.write.parquet(path)
        links = spark.read.schema(links.schema).parquet(path)
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
        if state == before or not state[0]:
            break
        before = state
        links = _small_star(_large_star(links))
    every = vertices.select("vertex").unionByName(edges.select(F.explode(F.array("src", "dst")).alias("vertex"))).distinct()
    return every.join(links.select(F.col("src").alias("vertex"), "dst"), "vertex", "left").select(
        "vertex", F.coalesce("dst", "vertex").alias("component")
    )
