"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf.  The leaves of one group, in order, form a tree in which
each run of ``ARITY`` nodes is hashed into their parent; the roots of all
groups form one more such tree, whose root stands for the whole dataset.

Only every few levels are stored.  A proof needs the siblings of all levels in
between, so extraction takes the stored nodes of one aligned subtree at a time,
computes the missing levels again, hands each node its siblings, and forgets
them.  A subtree holds at most ``ARITY ** STORED_EVERY`` nodes, so a group with
most of the rows is many tasks' work, and no task holds a tree.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from caregap.llm.common import stored

ARITY = 8
STORED_EVERY = 3
SUBTREE = ARITY**STORED_EVERY


def field(column: str | Column) -> Column:
    """A value as ``<bytes>:<value>``, null as ``-``, so that no two rows read alike."""
    text = (F.col(column) if isinstance(column, str) else column).cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*columns: str | Column) -> Column:
    """The SHA-256 of a row's fields, as lower-case hex."""
    return F.sha2(F.concat(*map(field, columns)), 256)


def _parents(nodes: Column) -> Column:
    """The digests of each run of nodes."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / ARITY).cast("int") - 1)
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(nodes, i * ARITY + 1, ARITY), ""), 256))


def _depth(size: Column) -> Column:
    """How many levels lie between ``size`` leaves and their root."""
    return reduce(lambda depth, k: depth + (size > F.lit(ARITY**k)).cast("int"), range(20), F.lit(0))


@dataclass(frozen=True)
class Manifest:
    """Stored nodes of every ``STORED_EVERY``-th level of all trees, leaves first.

    Nodes have ``tree`` (the number of their group, in order), ``place`` in their
    level, ``levels`` (how many lie above them in the tree) and ``node``.
    """

    levels: list[DataFrame]
    top: list[DataFrame]

    def root(self) -> str | None:
        """The digest of the whole dataset; None without rows."""
        row = self.top[-1].select("node").first()
        return row and row["node"]


def _climb(leaves: DataFrame, largest: int) -> list[DataFrame]:
    """The stored levels above ``leaves``, up to one node a tree."""
    levels = [leaves]
    while largest > 1:
        steps = F.least(F.lit(STORED_EVERY), F.col("levels"))
        below = levels[-1].groupBy("tree", F.expr(f"place div {SUBTREE}").alias("place"), "levels").agg(
            F.transform(F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "node"))),
                        lambda n: n["node"]).alias("nodes"))
        for step in range(STORED_EVERY):
            below = below.withColumn("nodes", F.when(F.lit(step) < steps, _parents(F.col("nodes")))
                                     .otherwise(F.col("nodes")))
        levels.append(stored(below.select(
            "tree", "place", (F.col("levels") - steps).alias("levels"), F.col("nodes")[0].alias("node")),
            "manifest_level"))
        largest = -(-largest // SUBTREE)
    return levels


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str) -> Manifest:
    """Build the trees of ``rows``, which have their digests in the column ``leaf``.

    Groups follow each other in ascending order, null first, as do a group's
    rows by ``order``; rows that share it follow by digest.  The manifest's leaves
    keep all columns of ``rows``.  An empty table has no root.  The numbering
    uses one small row for each group and partition.
    """
    keep = F.struct(*[F.col(c) for c in rows.columns]).alias("row")
    # Stored first: finding the ranges reads it once more than the sort.
    packed = stored(rows.select(
        keep, F.col(group).alias("g"), F.col(order).alias("o"), F.col(leaf).alias("node")), "manifest_digests")
    # A range partition and its sort give each row its place without any group in one task.
    dealt = packed.repartitionByRange("g", "o", "node").sortWithinPartitions("g", "o", "node")
    dealt = stored(dealt.withColumn("at", F.monotonically_increasing_id()), "manifest_rows")
    part = F.shiftright("at", 33)
    runs = dealt.groupBy("g", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    by_group = Window.partitionBy("g")
    runs = runs.select(
        F.col("g").alias("run_g"), F.col("part").alias("run_part"),
        (F.dense_rank().over(Window.orderBy("g")) - 1).cast("long").alias("tree"),
        (F.sum("n").over(by_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))).alias("before"),
        F.col("first"), F.sum("n").over(by_group).alias("size"))
    runs = stored(runs, "manifest_runs")
    leaves = dealt.join(runs, (part == F.col("run_part")) & F.col("g").eqNullSafe(F.col("run_g"))).select(
        "tree", (F.col("at") - F.col("first") + F.coalesce("before", F.lit(0))).alias("place"),
        _depth(F.col("size")).alias("levels"), "node", "row")
    sizes = runs.agg(F.max("size"), F.max("tree")).first()
    if sizes[0] is None:
        return Manifest([leaves], [leaves])
    levels = _climb(leaves, sizes[0])
    top = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                            _depth(F.lit(sizes[1] + 1)).alias("levels"), "node")
    return Manifest(levels, _climb(top, sizes[1] + 1))


PROOF = "array<struct<place:int,siblings:array<string>>>"


def _descend(levels: list[DataFrame], proofs: DataFrame) -> DataFrame:
    """The proofs of the lowest level's nodes, from those of the highest."""
    for nodes in reversed(levels[:-1]):
        held = [c for c in ("row",) if c in nodes.columns]
        subtree = nodes.groupBy("tree", F.expr(f"place div {SUBTREE}").alias("place"), "levels").agg(
            F.array_sort(F.collect_list(F.struct(F.col("place").alias("at"), "node", *held)),
                         lambda a, b: (a["at"] - b["at"]).cast("int")).alias("nodes"))
        subtree = subtree.withColumn("level_0", F.transform("nodes", lambda n: n["node"]))
        for k in range(1, STORED_EVERY):
            subtree = subtree.withColumn(f"level_{k}", _parents(F.col(f"level_{k - 1}")))

        def siblings(at: Column) -> Column:
            steps = []
            for k in range(STORED_EVERY):
                place = F.floor((at % SUBTREE) / ARITY**k)
                first = (place - place % ARITY + 1).cast("int")
                own = (place % ARITY).cast("int")
                run = F.slice(F.col(f"level_{k}"), first, ARITY)
                others = F.concat(F.slice(run, F.lit(1), own), F.slice(run, own + 2, F.lit(ARITY)))
                steps.append(F.struct(own.alias("place"), others.alias("siblings")))
            return F.slice(F.array(*steps), F.lit(1), F.least(F.lit(STORED_EVERY), F.col("levels")))

        above = proofs.select("tree", "place", "subroot", F.col("proof").alias("above"))
        proofs = subtree.join(above, ["tree", "place"]).select("tree", "subroot", F.explode(F.transform(
            "nodes", lambda n: F.struct(
                n["at"].alias("place"), n["node"].alias("node"), *[n[c].alias(c) for c in held],
                F.concat(siblings(n["at"]), F.col("above")).alias("proof")))).alias("n")).select("tree", "subroot", "n.*")
    return proofs


def extract_proofs(manifest: Manifest) -> DataFrame:
    """Every row with its ``subroot`` and ``proof``.

    The row stands in the struct ``row``.  A proof lists, from the leaf to the
    root of the dataset, a node's place among its run and the run's other nodes.
    """
    top = manifest.top[-1].select("*", F.lit(None).cast("string").alias("subroot"),
                                  F.array().cast(PROOF).alias("proof"))
    groups = _descend(manifest.top, top).select(
        F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("node").alias("subroot"),
        "proof", "node")
    if len(manifest.levels) == 1:  # every group is one row, its own root
        groups = groups.join(manifest.levels[0].select("tree", "row"), "tree")
    else:
        groups = _descend(manifest.levels, stored(groups, "manifest_roots"))
    return groups.select("row", F.col("node").alias("leaf"), "subroot", "proof")


def fold_proof(leaf: str | Column, proof: str | Column) -> Column:
    """The root that a leaf and its proof give; another leaf gives another root."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, start, lambda node, step: F.sha2(F.concat(
        F.array_join(F.slice(step["siblings"], F.lit(1), step["place"]), ""), node,
        F.array_join(F.slice(step["siblings"], step["place"] + 1, F.lit(ARITY)), "")), 256))
