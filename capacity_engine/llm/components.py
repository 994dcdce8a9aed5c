"""Connected components of a graph given by its edges, and blocks to compare the members of a group in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capacity_engine.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node of ``edges`` (``a``, ``b``) can reach.

    Each round links a node's larger neighbours, then all of its smaller ones, to
    the smallest node it knows, until only stars are left. That takes a number of
    rounds that grows with the logarithm of the longest path. Rounds are written to
    the shared checkpoint folder, so a lost executor costs one of them at most.
    Returns ``node`` and ``component`` for every node that has an edge.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("hub"), F.least("a", "b").alias("low"))
        large = (both.where("b > a").join(least, F.col("a") == F.col("hub"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low")).withColumnRenamed("a", "hub")
        small = (large.join(least, F.col("a") == F.col("hub"))
                 .select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                                           F.struct(F.col("a"), F.col("low").alias("b")))).alias("edge"))
                 .select("edge.a", "edge.b").where("a > b").distinct())
        edges = small.checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return stars.union(stars.select("component", "component").distinct())
        before = now


def in_blocks(rows: DataFrame, row_id: str, parts: Column) -> DataFrame:
    """Rows repeated so that any two rows of one group meet in one block.

    ``parts`` is the number of parts that a row's group is cut into. A block has the
    rows of two parts, ``one`` and ``two``, or of a single one; ``part`` is the row's own.
    A group of any size so goes to many tasks, each with a bounded number of rows.
    """
    cut = rows.withColumn("parts", parts.cast("int")).withColumn("part", F.pmod(F.xxhash64(row_id), "parts").cast("int"))
    return (cut.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .withColumn("one", F.least("part", "with")).withColumn("two", F.greatest("part", "with")).drop("parts", "with"))
