"""Align the tokens of two tokenizers, and learn which tokens stand for each other.

A text is tokenized whole by both.  The bytes where tokens of both end together
separate groups; the two tokens that end a group are linked.

Counted over a corpus, links form a translation table from one vocabulary to the
other.  Of two linked tokens one ends with all of the other's bytes, so the table
has at most as many rows as the vocabularies have tokens, times the length of
the longest one, whatever the size of the corpus.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import StructType

#: Rows leave a task once they hold this many characters.
SLICE = 1_000_000
#: Rows whose links are looked up at once.
LOOKED_UP = 500


def _byte_alphabet() -> dict[str, int]:
    """The printable character for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for characters from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or (161 <= b <= 255 and b != 173)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


#: How byte-level vocabularies of this family split a text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class ByteLevelTokenizer:
    """A byte-level BPE tokenizer file, given the text with a space before it.

    Ids are in the order of merges, so they serve as ranks; special tokens are not
    among them, and their strings in a text are plain text.  Two encoders give the
    same ids: the faster one fails on white space of a million characters, so the
    other takes texts above ``LONG``.
    """

    LONG = 200_000

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding

        self._path = path
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        added = {t["id"] for t in content.get("added_tokens", [])}
        alphabet = _byte_alphabet()
        ranks = {bytes(map(alphabet.__getitem__, token)): i
                 for token, i in content["model"]["vocab"].items() if i not in added}
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token
        self._encoding = Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _for_long_texts(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self._path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def encode(self, text: str) -> list[int]:
        if len(text) > self.LONG:
            return self._for_long_texts.encode(" " + text, add_special_tokens=False).ids
        return self._encoding.encode_ordinary(" " + text)


class PieceTokenizer:
    """A sentence-piece model with byte fallback, which puts a space before the text itself."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=path)
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self._model.id_to_piece, range(self._model.get_piece_size())))]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class Aligner:
    """Aligns texts between two tokenizers by the bytes where their tokens end."""

    def __init__(self, path_a: str, path_b: str) -> None:
        self._sides = (ByteLevelTokenizer(path_a), PieceTokenizer(path_b))
        self._sizes = [np.array([len(t) for t in side.tokens], np.int64) for side in self._sides]
        self._most = max(map(len, self._sizes))
        # Every id as text, with each sign that may follow it in a list of groups.
        self._names = [f"{i}{sign}" for sign in ",|;" for i in range(self._most)]

    def align(self, text: str | None) -> tuple[int, int, str, bytes]:
        """Numbers of tokens, groups as text, and links as pairs of 32-bit ids."""
        if not text:
            return 0, 0, "", b""
        ids = [side.encode(text) for side in self._sides]
        whole = b" " + text.encode("utf-8", "surrogatepass")
        if any(b"".join(map(side.tokens.__getitem__, i)) != whole for side, i in zip(self._sides, ids)):
            return 0, 0, "", b""
        a, b = (np.array(i, np.int64) for i in ids)
        last_a, last_b = self._shared_ends(a, b)
        links = np.stack([a[last_a], b[last_b]], axis=1).astype("<u4").tobytes()
        return len(a), len(b), self._groups(a, b, last_a, last_b), links

    def _shared_ends(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in both id arrays of the tokens that end at the same byte."""
        ends_a, ends_b = (np.cumsum(sizes[ids]) for sizes, ids in zip(self._sizes, (a, b)))
        spot = np.searchsorted(ends_b, ends_a)  # both end with the text, so every place is found
        shared = np.flatnonzero(ends_b[spot] == ends_a)
        return shared, spot[shared]

    def _groups(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray) -> str:
        """The ids of every group, those of ``a`` before those of ``b``, as text."""
        sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        listed = np.empty(len(a) + len(b), np.int64)
        names_a, names_b = a.copy(), b.copy()
        names_a[last_a] += self._most
        names_b[last_b] += 2 * self._most
        # Before a token stand its own side's earlier ones and the other side's earlier groups.
        listed[np.arange(len(a)) + np.repeat(last_b + 1 - sizes_b, sizes_a)] = names_a
        listed[np.arange(len(b)) + np.repeat(last_a + 1, sizes_b)] = names_b
        return "".join(map(self._names.__getitem__, listed.tolist()))[:-1]


def align_tokens(
    docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``n_a``, ``n_b``, ``groups``, ``links_a`` and ``links_b`` of every row's text.

    ``path_a`` names a byte-level tokenizer file, ``path_b`` a sentence-piece
    model.  ``groups`` lists the ids of both sides, as in ``5,6|7;8|9,10``.  The
    linked ids stand at the same places of the two arrays.  A text that is null
    or empty, or that a tokenizer does not give back byte for byte, has none.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(path_a, path_b)
        for batch in batches:
            first, rows, held = 0, [], 0
            for at, text in enumerate(batch.column("text"), 1):
                rows.append(aligner.align(text.as_py()))
                held += len(rows[-1][2])
                if held > SLICE or at == batch.num_rows:
                    yield _rows(batch.column("doc_id").slice(first, at - first), rows)
                    first, rows, held = at, [], 0

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        align, f"doc_id {kind}, n_a long, n_b long, groups string, links_a array<int>, links_b array<int>"
    ).withColumnRenamed("doc_id", id_col)


def _rows(ids: pa.Array, rows: list[tuple[int, int, str, bytes]]) -> pa.RecordBatch:
    n_a, n_b, groups, links = zip(*rows)
    pairs = np.frombuffer(b"".join(links), "<i4").reshape(-1, 2)
    offsets = pa.array(np.cumsum([0, *(len(link) // 8 for link in links)]), pa.int32())
    sides = [pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(pairs[:, k]))) for k in (0, 1)]
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), *sides],
        ["doc_id", "n_a", "n_b", "groups", "links_a", "links_b"])


def translation_table(aligned: DataFrame) -> DataFrame:
    """``a``, ``b``, how many links hold them (``links``), and whether ``a`` is ``best`` for ``b``.

    Of the tokens linked with one ``b``, those with the most links are best.
    """
    pairs = aligned.select(F.explode(F.arrays_zip("links_a", "links_b")).alias("link"))
    counted = pairs.groupBy(F.col("link.links_a").alias("a"), F.col("link.links_b").alias("b")).agg(
        F.count("*").alias("links"))
    return counted.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, table: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best``, its links that are best, and ``count_sum``, their summed counts.

    The table is sent to every task: the vocabularies bound its size.
    """
    known = table.toArrow()
    code = (known.column("a").to_numpy().astype(np.int64) << 32) | known.column("b").to_numpy()
    order = np.argsort(code)
    code = code[order]
    value = np.stack([known.column("best").to_numpy()[order], known.column("links").to_numpy()[order]]).astype(np.int64)
    schema = StructType([*aligned.schema.fields]).add("n_best", "long").add("count_sum", "long")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, LOOKED_UP) for whole in batches for at in range(0, whole.num_rows, LOOKED_UP)):
            a, b = batch.column("links_a"), batch.column("links_b")
            links = (a.flatten().to_numpy().astype(np.int64) << 32) | b.flatten().to_numpy()
            found = value[:, np.searchsorted(code, links)] if len(code) else np.zeros((2, 0), np.int64)
            sums = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(found, axis=1)], axis=1)
            ends = np.cumsum(np.append(0, np.array(a.value_lengths().fill_null(0))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(s[ends[1:]] - s[ends[:-1]]) for s in sums)],
                [*batch.schema.names, "n_best", "count_sum"])

    return aligned.mapInArrow(score, schema)
