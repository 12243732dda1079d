"""Remove passages that stand in an earlier document, byte for byte.

A byte goes if some string of ``length`` bytes that covers it also starts in a
document with a smaller id.  Comparing every suffix of a corpus would mean
sorting one per byte, so suffixes are anchored: of the short strings inside
each window of ``length`` bytes the one with the smallest hash is its anchor,
and equal windows have equal anchors at equal places.

The anchored windows are sorted deep-shallow.  Spark sorts them to a shallow
depth, by the anchor's own bytes, after anchors that only one document has are
dropped.  Within the groups that still share that long prefix, a blind trie
orders the windows: it branches on single distinguishing bytes and compares
each window in full only once.  Documents come in order, so a window that is
already in the trie stands in an earlier one.  Whole copies of an earlier
document are told by their digest and take no part in this.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from caregap.llm.common import id_and_text

#: Bytes of an anchor: shorter ones are fewer, but more often shared by chance.
ANCHOR = 18
_SLICE = 1 << 23
_BASE = 0x9E3779B97F4A7C15


def anchored_windows(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key and place of each anchor, with the first and last window start it stands for."""
    parts = []
    for base in range(0, max(len(text) - length + 1, 0), _SLICE):
        own = np.frombuffer(text, np.uint8, offset=base)[:_SLICE + length - 1].astype(np.uint64)
        # Hashes of all strings of ANCHOR bytes, put together from powers of two.
        power, size, done, total = own + np.uint64(1), 1, 0, None
        while size <= ANCHOR:
            if ANCHOR & size:
                if total is None:
                    total = power.copy()
                else:
                    n = len(own) - done - size + 1
                    total = total[:n] * np.uint64(pow(_BASE, size, 2**64)) + power[done:done + n]
                done += size
            power = power[:-size] * np.uint64(pow(_BASE, size, 2**64)) + power[size:] if len(power) > size else power
            size *= 2
        total = (total ^ (total >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)
        total ^= total >> np.uint64(32)
        # The smallest hash of each window, the leftmost of equal ones.
        low = (total & np.uint64(2**64 - 2**24)) | np.arange(len(total), dtype=np.uint64)
        span, width = length - ANCHOR + 1, 1
        while 2 * width <= span:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        if width < span:
            low = np.minimum(low[:len(total) - span + 1], low[span - width:])
        at = (low & np.uint64(2**24 - 1)).astype(np.int64)
        first = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
        last = np.r_[first[1:], len(at)] - 1
        parts.append((total[at[first]].astype(np.int64), at[first] + base, first + base, last + base))
    if not parts:
        return (np.zeros(0, np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*parts))


class BlindTrie:
    """Strings of one length; inner nodes hold only the place where they branch."""

    def __init__(self) -> None:
        self._root = None

    def seen(self, string: bytes, owner) -> object:
        """The owner under which ``string`` was first put in, now or before."""
        if self._root is None:
            self._root = (string, owner)
            return owner
        node = self._root
        while isinstance(node, list):  # down to any leaf, without comparing
            node = node[1].get(string[node[0]]) or next(iter(node[1].values()))
        if node[0] == string:
            return node[1]
        apart = next(i for i, (a, b) in enumerate(zip(string, node[0])) if a != b)
        leaf, above, byte, below = (string, owner), None, None, self._root
        while isinstance(below, list) and below[0] < apart:
            above, byte, below = below, string[below[0]], below[1][string[below[0]]]
        if isinstance(below, list) and below[0] == apart:
            below[1][string[apart]] = leaf
            return owner
        branch = [apart, {node[0][apart]: below, string[apart]: leaf}]
        if above is None:
            self._root = branch
        else:
            above[1][byte] = branch
        return owner


def repeated_spans(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` (start, end exclusive, in bytes of UTF-8) to remove.

    Every row with an id is returned; a null text is empty, and texts shorter
    than ``length`` bytes have no spans.  Rows that repeat an id count as one
    document and lose only what a smaller id holds.
    """
    texts = id_and_text(docs, id_col, text_col).where("doc_id IS NOT NULL")
    kind = texts.schema["doc_id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(anchored_windows(t.as_py().encode(), length)[0]) for t in batch.column("text")]
            rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)),
                 pa.array(np.concatenate(found) if found else [], pa.int64())], ["doc_id", "key"])

    digests = texts.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    copies = digests.join(firsts, "digest").where("doc_id > first_id").select("doc_id").distinct()
    # All joins with the texts read one and the same shuffle of them by id.
    own = texts.join(copies.hint("merge"), "doc_id", "left_anti")

    # Anchors of two documents or more: neighbours in the order of keys share one.
    order = Window.partitionBy("key").orderBy("doc_id")
    shared = own.mapInArrow(keys, f"doc_id {kind}, key long").select(
        "doc_id", "key", F.lag("doc_id").over(order).alias("before"), F.lead("doc_id").over(order).alias("after")
    ).where("before <> doc_id OR after <> doc_id").groupBy("doc_id").agg(F.collect_set("key").alias("keys"))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, grams, starts, held = [], [], [], []
            for i, (text, wanted) in enumerate(zip(batch.column("text"), batch.column("keys"))):
                raw = text.as_py().encode()
                key, at, first, last = anchored_windows(raw, length)
                for k in np.flatnonzero(np.isin(key, wanted.values.to_numpy())).tolist():
                    rows.append(i)
                    grams.append(raw[at[k]:at[k] + ANCHOR])
                    starts.append(first[k])
                    held.append(raw[first[k]:last[k] + length])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(grams, pa.binary()),
                 pa.array(starts, pa.int64()), pa.array(held, pa.binary())], ["doc_id", "gram", "start", "piece"])

    windows = own.join(shared.hint("merge"), "doc_id").select("doc_id", "text", "keys").mapInArrow(
        pieces, f"doc_id {kind}, gram binary, start long, piece binary")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, trie, whole = None, BlindTrie(), {}
        for batch in batches:
            rows, starts, ends = [], [], []
            ids = batch.column("doc_id").to_pylist()
            for i, (gram, piece, at) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("gram", "piece", "start")))):
                if gram != group:
                    group, trie, whole = gram, BlindTrie(), {}
                if whole.get(piece, ids[i]) != ids[i]:  # all its windows came with an earlier document
                    rows.append(i)
                    starts.append(at)
                    ends.append(at + len(piece))
                    continue
                whole[piece] = ids[i]
                for k in range(len(piece) - length + 1):
                    if trie.seen(piece[k:k + length], ids[i]) != ids[i]:
                        if rows and rows[-1] == i and ends[-1] >= at + k:
                            ends[-1] = at + k + length
                        else:
                            rows.append(i)
                            starts.append(at + k)
                            ends.append(at + k + length)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                 pa.array(ends, pa.int64())], ["doc_id", "start", "end"])

    found = windows.repartition("gram").sortWithinPartitions("gram", "doc_id").mapInArrow(
        compare, f"doc_id {kind}, start long, end long"
    ).groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))
    whole = F.when(F.octet_length("text") >= length, F.array(F.struct(
        F.lit(0).cast("long").alias("start"), F.octet_length("text").cast("long").alias("end"))))
    return texts.join(found.hint("merge"), "doc_id", "left").join(
        copies.withColumn("copy", F.lit(True)).hint("merge"), "doc_id", "left"
    ).select("doc_id", "text", F.when(F.col("copy"), whole).otherwise(F.col("spans")).alias("spans"))


KEPT = "n_bytes long, n_removed long, n_spans long, kept binary"


def drop_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    ``n_spans`` counts unbroken removed runs.  See ``repeated_spans`` for odd rows.
    """
    marked = repeated_spans(docs, length, id_col, text_col)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, removed, runs, kept = [], [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                raw, done, parts, n_runs, last = text.as_py().encode(), 0, [], 0, -1
                for span in spans or []:
                    if span["start"] > last:
                        parts.append(raw[max(done, 0):span["start"]])
                        n_runs += 1
                    done = last = max(last, span["end"])
                parts.append(raw[done:])
                sizes.append(len(raw))
                runs.append(n_runs)
                kept.append(b"".join(parts))
                removed.append(len(raw) - len(kept[-1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (sizes, removed, runs)),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = marked.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "text", "spans").mapInArrow(cut, f"doc_id {kind}, {KEPT}").withColumnRenamed(
        "doc_id", id_col)
