"""Approximate nearest neighbours by inner product, with a forest of random-projection trees.

Trees are grown on a bounded sample; every vector is then filed in one leaf of
each tree.  A query walks all trees through one priority queue, so the leaves
it is most likely to share with its neighbours come first whatever tree they
belong to, until it has met enough vectors.  Those are ranked by their exact
inner products.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from caregap.llm.common import stored


@dataclass(frozen=True)
class Forest:
    """Split planes of all trees; a child below 0 is the leaf ``-child - 1``."""

    planes: np.ndarray    # one row per split
    offsets: np.ndarray
    children: np.ndarray  # (below the plane, above it)
    roots: np.ndarray
    leaves: int

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        node = np.repeat(self.roots[None, :], len(vectors), axis=0)
        while (inner := node >= 0).any():
            row, tree = np.nonzero(inner)
            at = node[row, tree]
            side = np.einsum("ij,ij->i", vectors[row], self.planes[at]) > self.offsets[at]
            node[row, tree] = self.children[at, side.astype(int)]
        return -node - 1

    def search(self, query: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
        """Leaves, most promising first, that hold ``enough`` vectors or more."""
        margins = self.planes @ query - self.offsets
        queue = [(-np.inf, int(root)) for root in self.roots]
        heapq.heapify(queue)
        found, met = [], 0
        while queue and met < enough:
            worst, node = heapq.heappop(queue)
            if node < 0:
                found.append(-node - 1)
                met += int(sizes[-node - 1])
                continue
            below, above = self.children[node]
            heapq.heappush(queue, (max(worst, margins[node]), int(below)))
            heapq.heappush(queue, (max(worst, -margins[node]), int(above)))
        return found


def grow_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 7) -> Forest:
    """Trees that split the sample between two random members until leaves are small.

    Where the members of a node cannot be told apart it stays one leaf.
    """
    rng = np.random.default_rng(seed)
    planes, offsets, children, leaves = [], [], [], 0

    def grow(members: np.ndarray) -> int:
        nonlocal leaves
        for _ in range(5 if len(members) > leaf_size else 0):
            a, b = sample[rng.choice(members, 2, replace=False)]
            plane = b - a
            side = sample[members] @ plane
            offset = np.median(side)
            above = side > offset
            if above.any():
                at = len(planes)
                planes.append(plane / np.linalg.norm(plane))
                offsets.append(offset / np.linalg.norm(plane))
                children.append((0, 0))
                children[at] = (grow(members[~above]), grow(members[above]))
                return at
        leaves += 1
        return -leaves

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(np.array(planes).reshape(-1, width), np.array(offsets),
                  np.array(children, int).reshape(-1, 2), np.array(roots), leaves)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def _best_of(asked: pa.Table, held: pa.Table, count: int, cells: int = 2_000_000) -> pa.Table:
    """``head``, ``id`` and ``score`` of the ``count`` best of ``held`` for each of ``asked``.

    Scores ``cells`` pairs at a time, so memory does not grow with both tables.
    """
    if not asked.num_rows or not held.num_rows:
        return pa.table({"head": asked["head"][:0], "id": held["id"][:0], "score": pa.array([], pa.float64())})
    by_id = np.argsort(held["id"].to_numpy(), kind="stable")
    points, candidates = _matrix(asked["v"]), _matrix(held["v"])[by_id].T
    best, best_scores = [], []
    step = max(1, cells // held.num_rows)
    for at in range(0, len(points), step):
        scores = points[at:at + step] @ candidates
        top = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        best.append(by_id[top])
        best_scores.append(np.take_along_axis(scores, top, axis=1))
    top = np.concatenate(best)
    rows = np.repeat(np.arange(len(top)), top.shape[1])
    return pa.table({"head": asked["head"].take(pa.array(rows)), "id": held["id"].take(pa.array(top.ravel())),
                     "score": np.concatenate(best_scores).ravel()})


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
    vector_col: str = "embedding", trees: int = 8, leaves: int = 16, sample_rows: int = 50_000,
    effort: float = 1.0, block_rows: int = 20_000,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k nearest.

    Queries are the rows of ``vectors`` for which ``is_query`` holds; all other
    rows and other queries are candidates.  Ties go to the smaller id.  The
    forest is grown on ``sample_rows`` vectors at most, to about ``leaves`` leaves
    a tree, and files every vector.  A query walks it until the leaves it met
    hold ``effort`` times as many entries as there are vectors, of the ``trees``
    entries of each; vectors without any clusters need about 1 for a recall of
    0.95, clustered ones far less.  Where a leaf holds, or is searched by, more
    than about ``block_rows`` vectors, they are compared in blocks of that size.
    Vectors that are null, zero, of another length than most, or hold a null,
    NaN or infinite component take no part; rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        vector_col, lambda x: x != 0)
    usable = vectors.where(sound & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.transform(vector_col, lambda x: x.cast("double")).alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    widths = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    kind = vectors.schema[id_col].dataType.simpleString()
    result = f"head {kind}, id {kind}, score double"
    if widths is None:
        return spark.createDataFrame([], f"query_id {kind}, rank int, vec_id {kind}, score double")
    usable = stored(usable.where(F.size("v") == widths["n"]).dropDuplicates(["id"]), "usable_vectors")

    # Of equal vectors only the k + 1 smallest ids can be among the nearest k of
    # anything, and equal queries share one search.
    order = Window.partitionBy("v").orderBy("id")
    members = usable.withColumn("copy", F.row_number().over(order)).where(F.col("copy") <= k + 1)
    queries = usable.where("asks")
    heads = stored(queries.groupBy("v").agg(F.min("id").alias("head")), "query_vectors")

    # One more dimension makes all lengths equal, so that near means a large product.
    longest = usable.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("v").toPandas()["v"]

    def lifted(rows: np.ndarray) -> np.ndarray:
        return np.c_[rows, np.sqrt(np.maximum(longest - (rows * rows).sum(axis=1), 0))]

    forest = grow_forest(lifted(np.stack(sample.to_list())), trees, max(1, len(sample) // leaves))

    def file_away(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves_of(lifted(_matrix(batch.column("v"))))
                rows = pa.array(np.repeat(np.arange(len(leaves)), leaves.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(rows), batch.column("v").take(rows), pa.array(leaves.ravel())],
                    ["id", "v", "leaf"])

    filed = members.select("id", "v").mapInArrow(file_away, f"id {kind}, v array<double>, leaf long")
    # As many rows as the forest has leaves, which the sample bounds.
    counted = members.select("id", "v").mapInArrow(
        file_away, f"id {kind}, v array<double>, leaf long").groupBy("leaf").count().collect()
    sizes = np.zeros(forest.leaves, int)
    for row in counted:
        sizes[row["leaf"]] = row["count"]
    # Never fewer than would fill the answer many times over.
    enough = max(effort * sizes.sum() / trees, trees * 50 * k)
    blocks = -(-sizes // block_rows)  # a leaf with very many vectors is searched in blocks

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.c_[_matrix(batch.column("v")), np.zeros(batch.num_rows)]
                found = [leaf for point in points for leaf in forest.search(point, sizes, enough)]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["leaf"])

    visits = np.zeros(forest.leaves, int)
    for row in heads.select("v").mapInArrow(visit, "leaf long").groupBy("leaf").count().collect():
        visits[row["leaf"]] = row["count"]

    def split_into(parts: np.ndarray) -> Column:
        """The entry of ``parts`` for the row's leaf, 1 at least."""
        many = [F.when(F.col("leaf") == leaf, n) for leaf, n in enumerate(parts.tolist()) if n > 1]
        return F.coalesce(*many, F.lit(1))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = np.c_[_matrix(batch.column("v")), np.zeros(batch.num_rows)]
            found = [(i, leaf, block) for i, point in enumerate(points)
                     for leaf in forest.search(point, sizes, enough) for block in range(blocks[leaf])]
            rows, leaves, parts = (pa.array(x, pa.int64()) for x in zip(*found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("head").take(rows), batch.column("v").take(rows), leaves, parts],
                ["head", "v", "leaf", "block"])

    probes = heads.select("head", "v").mapInArrow(probe, f"head {kind}, v array<double>, leaf long, block long")
    filed = filed.withColumn("block", F.pmod(F.xxhash64("id"), split_into(blocks)).cast("long"))
    # Each block of a leaf's queries meets every block of its vectors.
    asked_in = split_into(-(-visits // block_rows))
    probes = probes.withColumn("part", F.pmod(F.xxhash64("head"), asked_in).cast("int"))
    filed = filed.withColumn("part", F.explode(F.sequence(F.lit(0), asked_in - 1)))

    def rank(asked: pa.Table, held: pa.Table) -> pa.Table:
        return _best_of(asked, held, k + 1)

    key = ["leaf", "block", "part"]
    ranked = probes.groupBy(*key).cogroup(filed.groupBy(*key)).applyInArrow(rank, result)
    best = Window.partitionBy("head").orderBy(F.desc("score"), "id")
    ranked = ranked.groupBy("head", "id").agg(F.max("score").alias("score"))
    ranked = ranked.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)

    answers = queries.select(F.col("id").alias("query_id"), "v").join(heads, "v").select("query_id", "head").join(
        ranked, "head").where("id <> query_id")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return answers.select("query_id", F.row_number().over(final).alias("rank"),
                          F.col("id").alias("vec_id"), "score").where(F.col("rank") <= k)
