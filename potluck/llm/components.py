"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from potluck.session import new_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """For every node in `links` (`a`, `b`), the smallest node it is connected to: (`node`, `component`).

    Alternates two steps until the links no longer change.  The large-star step
    links each node's larger neighbours to its smallest neighbour, the
    small-star step does so with the smaller ones; both keep components as they
    are, and in the end each node is linked to its component's smallest node.
    Every round is written to the shared work folder, so a lost executor costs
    one round at most.  Minima are combined before the shuffle, so a node with
    very many neighbours does no harm.
    """
    spark = links.sparkSession
    folder = new_work_dir(spark, "components")

    def stored(edges: DataFrame, name: str) -> DataFrame:
        edges.write.parquet(f"{folder}/{name}")
        return spark.read.schema("a bigint, b bigint").parquet(f"{folder}/{name}")

    def star(edges: DataFrame, large: bool) -> DataFrame:
        """Links (larger, smaller) after one step."""
        if large:
            near = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        else:
            near = edges
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        moved = near.join(least, "a")
        if large:
            moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        else:
            moved = moved.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b")).where("a <> b")
        return moved.distinct()

    def summary(edges: DataFrame):
        return edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, step = stored(ordered, "links"), 0
    before, now = None, summary(edges)
    while before != now and now[0]:
        step += 1
        edges = stored(star(star(edges, large=True), large=False), f"round-{step}")
        before, now = now, summary(edges)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
