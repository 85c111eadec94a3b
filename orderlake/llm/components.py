"""Connected components of a large graph whose edges are rows of a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id that each node reaches, over undirected ``edges`` (``a``, ``b``: bigint).

    Returns one row (``node``, ``component``) per node of an edge. Every pass
    links each node and its larger neighbours to its smallest neighbour, then each node to the
    smallest of its smaller ones, until the edges are stars around the
    component's smallest id. A node with many edges is reduced by partial aggregation
    first. Each pass is written to the shared work folder, so neither lineage nor
    a lost executor makes earlier passes run again; only a count and a checksum
    reach the driver.
    """
    spark = edges.sparkSession
    links = stage(_downward(edges.select(F.col("a").cast("long"), F.col("b").cast("long"))), name="components")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if not state[0]:
            return spark.createDataFrame([], "node long, component long")
        if state == seen:
            break
        seen = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = _downward(links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b")))
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a")
        links = stage(_downward(small.select("a", F.col("least").alias("b")).union(small.select("b", "least"))),
                      name="components")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger to the smaller id, without loops."""
    return (edges.toDF("a", "b").where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
