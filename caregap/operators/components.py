"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from caregap.config import new_run_folder
from caregap.sources.writers import replace_table


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable from it.

    Covers every node of a link between two different nodes.  Alternates two
    steps until nothing changes: each node ties its larger neighbours to its
    smallest one, then its smaller neighbours and itself.  The number of steps
    grows with the logarithm of a component's size, and minima are combined
    before any shuffle, so a node with very many links is no burden.  The links
    of every step are written to the shared work folder, which cuts the plan.
    Joins are merges: stored links are small on disk but large in memory, so
    broadcasting them would fill the driver.
    """
    folder = new_run_folder(links.sparkSession, "component_links")
    step, state = 0, None
    edges = replace_table(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct(),
        f"{folder}/{step}")
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = mark

        around = edges.union(edges.select("b", "a"))
        lowest = around.groupBy("a").agg(F.min("b").alias("low")).select(
            "a", F.least("a", "low").alias("low"))
        large = around.join(lowest.hint("merge"), "a").where("b > a").select(F.col("b").alias("a"),
                                                                F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest.hint("merge"), "a").where("b <> low").select(F.col("b").alias("a"),
                                                                  F.col("low").alias("b"))
        step += 1
        edges = replace_table(small.union(lowest).distinct(), f"{folder}/{step}")
