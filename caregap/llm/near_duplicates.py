"""Groups of near-duplicate documents by MinHash, odd sketches and exact checks.

Each document is the set of its distinct word shingles.  MinHash samples of a
set are banded to find candidates, and also folded into an odd sketch: a bitmap
in which each sample flips one bit.  Where two sketches differ in x bits of n,
with k samples each, 1 + n / (4k) * ln(1 - 2x / n) estimates the similarity,
most precisely near 1.  Candidates whose estimate is clearly too low are
dropped; all others are confirmed on their full sets.

Documents with equal sets are one class from the start.  Members of a band's
bucket are first compared with its leader only, the document that meets most
others, which joins a large group of copies without comparing its pairs.

Some buckets then still hold several components: documents that are not similar
to their leader may be similar to another member.  They are searched by
differences: two documents that are similar, but not both similar to their leader,
must differ from it in some of the same shingles.  How many follows from their
sizes, so only each document's rarest differences are joined, and no link is lost.
Where more than ``COMPANY`` documents share a leader, they take turns first: each
bucket gets a new leader from its rarest component, until a turn adds no link.
A document meets one leader a bucket and turn, so pairs grow with the documents
and not with the square of a group.  That joins most of a large group cheaply and
leaves the search only what is still apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from caregap.llm.common import id_and_text, stored
from caregap.operators.components import connected_components

BANDS = 40
ROWS = 6
#: Documents that may share a leader and be searched by differences at once.
COMPANY = 300
SKETCH_BITS = 1024
#: Estimates this far under the threshold are over five standard errors away.
SKETCH_MARGIN = 0.15

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SAMPLES = np.random.default_rng(17).integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)
_BAND_KEYS = np.random.default_rng(19).integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)


class Shingler:
    """64-bit hashes of the distinct word shingles of texts.

    Words are runs without ASCII white space, with A-Z in lower case.  Fewer
    words than a shingle make one shingle; no words make none.
    """

    def __init__(self, words: int, memory: int = 200_000) -> None:
        self._words, self._memory = words, memory
        self._known: dict[bytes, int] = {}

    def hashes(self, text: str) -> np.ndarray:
        words = text.encode("utf-8", "replace").lower().split()
        if not words:
            return np.zeros(0, np.uint64)
        if len(self._known) > self._memory:
            self._known.clear()
        known = self._known
        for word in set(words).difference(known):
            known[word] = xxhash.xxh3_64_intdigest(word)
        own = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
        size = min(self._words, len(words))
        total = own[:len(own) - size + 1] + np.uint64(size)
        for k in range(1, size):
            total = (total ^ (total >> np.uint64(29))) * _MIX + own[k:len(own) - size + 1 + k]
        return np.unique(_scrambled(total))


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    return x ^ (x >> np.uint64(29))


def minhash(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the sample functions over a set."""
    low = np.full(_SAMPLES.shape[1], np.iinfo(np.uint64).max)
    for at in range(0, len(hashes), 512):
        part = hashes[at:at + 512, None] * _SAMPLES[0] + _SAMPLES[1]
        np.minimum(low, part.min(axis=0), out=low)
    return low


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bitmap of the parities with which samples fall on each bit."""
    spots = _scrambled(samples + np.arange(len(samples), dtype=np.uint64) * _MIX) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(spots.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def sketch_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of each pair of sketches, given as rows of bytes."""
    apart = np.bitwise_count(a ^ b).sum(axis=1)
    inside = np.maximum(1 - 2 * apart / SKETCH_BITS, 1e-9)
    return 1 + SKETCH_BITS / (4 * BANDS * ROWS) * np.log(inside)


def _signatures(shingle_words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            size, key, bands, sketch = [], [], [], []
            for text in batch.column("text"):
                hashes = shingler.hashes(text.as_py())
                size.append(len(hashes))
                if not len(hashes):
                    key.append(None)
                    bands.append(None)
                    sketch.append(None)
                    continue
                samples = minhash(hashes)
                rows = samples.reshape(BANDS, ROWS)
                folded = _scrambled((_scrambled(rows) * _BAND_KEYS).sum(axis=1)
                                    + np.arange(BANDS, dtype=np.uint64))
                key.append(xxhash.xxh3_128_digest(hashes.tobytes()))
                bands.append(folded.astype(np.int64))
                sketch.append(odd_sketch(samples))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(key, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())],
                ["doc_id", "n_shingles", "set_key", "bands", "sketch"],
            )

    return sign


def _similar_sketches(pairs: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose sketches do not rule the threshold out."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8)
                        .reshape(-1, SKETCH_BITS // 8) for c in ("sketch_a", "sketch_b"))
                near = sketch_similarity(a, b) >= threshold - SKETCH_MARGIN
                yield batch.select(["a", "b"]).filter(pa.array(near))

    return pairs.mapInArrow(keep, pairs.select("a", "b").schema)


def _confirmed(pairs: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """The pairs of texts whose full sets are similar enough."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            near = []
            for text_a, text_b in zip(batch.column("text_a"), batch.column("text_b")):
                a, b = shingler.hashes(text_a.as_py()), shingler.hashes(text_b.as_py())
                both = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.mapInArrow(check, pairs.select("a", "b").schema)


def _differences(percent: int, shingle_words: int):
    """The shingles in which documents and their leaders differ, with what a partner must share.

    Sets of sizes s and t that differ in d shingles are similar enough if
    (100 + percent) * d <= (100 - percent) * (s + t).  ``tight`` and ``wide`` are
    how many of the rarest differences must be searched for partners that are
    not, or are, similar to the leader.
    """
    less, more = 100 - percent, 100 + percent

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(shingle_words)
        for batch in batches:
            size, apart, near, tight, wide = [], [], [], [], []
            for text, leader_text in zip(batch.column("text_a"), batch.column("text_b")):
                own, of_leader = shingler.hashes(text.as_py()), shingler.hashes(leader_text.as_py())
                differing = np.setxor1d(own, of_leader, assume_unique=True)
                n, reach = len(differing), less * len(of_leader)
                excess = more * n - less * len(own)
                size.append(len(own))
                apart.append(differing.astype(np.int64))
                near.append(excess <= reach)
                tight.append(n + 1 - max(1, -(-(excess + reach) // (2 * more))))
                wide.append(n + 1 - max(1, -(-(excess - reach + 2 * percent) // (2 * more))))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("a", "b", "component")), pa.array(size, pa.int64()),
                 pa.array(near, pa.bool_()), pa.array(tight, pa.int64()), pa.array(wide, pa.int64()),
                 pa.array(apart, pa.list_(pa.int64()))],
                ["a", "b", "component", "size", "near", "tight", "wide", "apart"])

    return compare


def _sharing_differences(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that share enough differences from a leader to be similar."""
    each = compared.select("*", F.size("apart").alias("n"), F.explode("apart").alias("shingle")).drop("apart")
    # Differences of one document alone come first in the order and match nothing.
    common = each.groupBy("b", "shingle").agg(F.count("*").alias("held")).where("held > 1")
    ranked = each.join(common, ["b", "shingle"]).groupBy(
        "a", "b", "component", "size", "near", "tight", "wide", "n"
    ).agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("common")).select(
        "*", F.posexplode("common").alias("at", "one")
    ).withColumn("rank", F.col("n") - F.size("common") + F.col("at")).select(
        "a", "b", "component", "size", "near", "tight", "wide", "n", "rank", F.col("one.shingle").alias("shingle"))
    ranked = stored(ranked.where("rank < tight OR (NOT near AND rank < wide)"), "rare_differences")

    # At the first difference that two documents share, all others that they share are still to come in both.
    far = ranked.where("NOT near").alias("x")
    partners = ranked.where("rank < tight").alias("y")
    return far.join(partners, F.expr(f"""
        x.b = y.b AND x.shingle = y.shingle AND x.component <> y.component
        AND (y.near OR (x.rank < x.tight AND x.a < y.a))
        AND {100 + percent} * abs(x.n - y.n) <= {100 - percent} * (x.size + y.size)
        AND {100 + percent} * (x.n + y.n - 2 * least(x.n - x.rank, y.n - y.rank)) <= {100 - percent} * (x.size + y.size)
    """)).select("x.a", F.col("y.a").alias("b")).distinct()


def _next_leaders(placed: DataFrame, turn: int) -> DataFrame:
    """Pairs of the members of buckets with a new leader, from the component with the fewest members there."""
    order = F.xxhash64("doc_id", F.lit(turn))
    leaders = placed.groupBy("bucket", "component").agg(
        F.count("*").alias("held"), F.min(F.struct(order, "doc_id"))["doc_id"].alias("leader")
    ).groupBy("bucket").agg(
        F.min(F.struct("held", "component", "leader")).alias("rare"), F.count("*").alias("components")
    ).where("components > 1").select("bucket", "rare.leader", F.col("rare.component").alias("own"))
    return placed.join(leaders, "bucket").where("component <> own").select(
        F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()


def near_duplicate_groups(
    docs: DataFrame, percent: int = 80, shingle_words: int = 5,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when the shared shingles are at least ``percent``
    of all their shingles; a component's id is its smallest ``doc_id``.  Null,
    empty or blank texts have no shingles and stand alone.  Rows that repeat an
    id give one row each, with the id's component; a row without an id has no
    component.
    """
    texts = id_and_text(docs, id_col, text_col)
    signed = stored(texts.mapInArrow(
        _signatures(shingle_words),
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_key binary, "
        "bands array<long>, sketch binary",
    ), "minhash_signatures")
    shingled = signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL")

    # Equal sets: one class each, compared through its smallest document.
    classes = stored(shingled.groupBy("set_key").agg(F.min("doc_id").alias("doc_id")), "set_classes")
    heads = shingled.join(classes, ["set_key", "doc_id"]).dropDuplicates(["doc_id", "set_key"])
    copies = shingled.select("set_key", F.col("doc_id").alias("a")).join(
        classes.withColumnRenamed("doc_id", "b"), "set_key").where("a <> b").select("a", "b")

    banded = heads.select("doc_id", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("held")).where("held > 1")
    met = stored(banded.join(shared, "bucket"), "shared_buckets")
    known = met.groupBy("doc_id").agg(F.sum("held").alias("meets"))
    leaders = met.join(known, "doc_id").groupBy("bucket").agg(
        F.min(F.struct(-F.col("meets"), "doc_id"))["doc_id"].alias("leader"))
    members = stored(met.join(leaders, "bucket").where("doc_id <> leader").drop("held"), "bucket_members")

    # What comparisons need of the documents that share a bucket.
    involved = met.select("doc_id").distinct()
    sketches = heads.select("doc_id", "sketch").dropDuplicates(["doc_id"])
    wanted = stored(
        sketches.join(involved, "doc_id").join(texts, "doc_id"), "candidate_texts")

    def both(column: str, pairs: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            side = wanted.select(F.col("doc_id").alias(end), F.col(column).alias(f"{column}_{end}"))
            pairs = pairs.join(side, end)
        return pairs

    def linked(pairs: DataFrame) -> DataFrame:
        near = stored(_similar_sketches(both("sketch", pairs), percent / 100), "sketched_pairs")
        return stored(_confirmed(both("text", near), percent, shingle_words), "near_links")

    links = linked(members.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct())

    # Buckets whose other members are still of several components, by the size of their leader's company.
    grouped = connected_components(links).withColumnRenamed("node", "doc_id")
    placed = members.join(grouped, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    several = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    left = stored(placed.join(several.select("bucket"), "bucket"), "open_buckets")
    company = left.groupBy("leader").agg((F.count_distinct("doc_id") > COMPANY).alias("large"))
    left = stored(left.join(company, "leader"), "sized_buckets")

    placed, turn = left.where("large").select("doc_id", "bucket", "leader", "component"), 0
    while not placed.isEmpty():
        found = linked(_next_leaders(placed.drop("leader"), turn))
        if found.isEmpty():
            break
        links, turn = links.union(found), turn + 1
        # Components that the new links join, by their old names.
        of = placed.select("doc_id", "component").distinct()
        joined = connected_components(
            found.join(of.toDF("a", "component_a"), "a").join(of.toDF("b", "component_b"), "b"),
            "component_a", "component_b").toDF("component", "joined")
        placed = stored(placed.join(joined, "component", "left").select(
            "doc_id", "bucket", "leader", F.coalesce("joined", "component").alias("component")), "open_buckets")

    # Every link that is still missing lies in a bucket of several components.
    apart = placed.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    searched = left.where("NOT large").select("doc_id", "leader", "component").union(
        placed.join(apart.select("bucket"), "bucket").select("doc_id", "leader", "component")
    ).select(F.col("doc_id").alias("a"), F.col("leader").alias("b"), "component").distinct()
    kind = searched.schema["a"].dataType.simpleString()
    compared = stored(both("text", searched).mapInArrow(
        _differences(percent, shingle_words),
        f"a {kind}, b {kind}, component {kind}, size long, near boolean, tight long, wide long, apart array<long>",
    ), "leader_differences")
    links = links.union(linked(_sharing_differences(compared, percent)))

    components = connected_components(links.union(copies))
    return signed.select("doc_id", "n_shingles").join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    ).select(F.col("doc_id").alias(id_col), "n_shingles",
             F.coalesce("component", "doc_id").alias("component_id"))
