"""Pack tokenized documents into training sequences of a fixed capacity.

Documents are tokenized, cut only where longer than a sequence, and packed by
vector best-fit: every sequence has a capacity of tokens, of documents and of
attention cost (the sum of squared piece lengths), and each piece, longest
first, goes to the open sequence that fits it in every dimension and is left
with the smallest weighted residual norm, or whose residual has the largest
weighted dot product with the piece.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from caregap.llm.common import id_and_text, stored


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold, and how each dimension weighs in the choice."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)
    choose: str = "norm"

    def __post_init__(self) -> None:
        if self.choose not in ("norm", "dot"):
            raise ValueError("choose must be 'norm' or 'dot'")


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    For tokenizers whose tokens never cross white space: each distinct word is
    encoded once and the first ``memory`` words are remembered.
    """

    def __init__(self, tokenizer_path: str, memory: int = 400_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._memory = memory
        self._known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        known = self._known
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        new = list(set(words).difference(known))
        full = len(known) >= self._memory
        if new:
            encoded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
            known.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, encoded))
        ids = b"".join(map(known.__getitem__, words))
        if full:
            for word in new:
                del known[word]
        return ids


@cache
def word_encoder(tokenizer_path: str) -> WordEncoder:
    """The encoder of this Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer_path)


PIECES = "doc_id {id}, piece int, start long, length long, ids_crc32 long"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, max_tokens: int = 4096, end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """One row per piece of each document: its place, length and checksum of its ids.

    Every document ends with ``end_id``, so an empty or null text gives one
    piece of one token.  ``with_ids`` adds the token ids themselves.
    """
    texts = id_and_text(docs, id_col, text_col)
    schema = PIECES.format(id=texts.schema["doc_id"].dataType.simpleString())
    if with_ids:
        schema += ", ids array<int>"
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            row, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, text in enumerate(batch.column("text")):
                tokens = encoder.encode(text.as_py()) + end
                for n, at in enumerate(range(0, len(tokens), 4 * max_tokens)):
                    part = tokens[at:at + 4 * max_tokens]
                    row.append(i)
                    piece.append(n)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(np.frombuffer(part, "<u4").astype("int32"))
            columns = [
                batch.column("doc_id").take(pa.array(row, pa.int32())),
                pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by vector best-fit, longest first."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    sequence = np.zeros(len(lengths), np.int64)
    offset = np.zeros(len(lengths), np.int64)
    room = np.zeros((3, len(lengths)))  # what open sequences have left, as shares
    name = np.zeros(len(lengths), np.int64)
    used, opened = 0, 0
    shortest = lengths.min() / limits[0] if len(lengths) else 0
    for done, i in enumerate(np.argsort(-lengths, kind="stable")):
        need = np.array([lengths[i], 1, lengths[i] ** 2]) / limits
        if (need > 1).any():
            raise ValueError(f"a piece of {lengths[i]} tokens exceeds a sequence's capacity")
        left = room[:, :used] - need[:, None]
        if capacity.choose == "norm":
            cost = weights @ (left * left)
        else:
            cost = -((weights * need) @ room[:, :used])
        cost[(left < -1e-12).any(axis=0)] = np.inf
        best = int(np.argmin(cost)) if used else -1
        if best < 0 or cost[best] == np.inf:
            best, used = used, used + 1
            room[:, best], name[best] = 1.0, opened
            opened += 1
        sequence[i] = name[best]
        offset[i] = round((1 - room[0, best]) * limits[0])
        room[:, best] -= need
        if room[0, best] < shortest - 1e-12:  # full: the last open one takes its place
            used -= 1
            room[:, best], name[best] = room[:, used], name[used]
    return sequence, offset


def pack(
    pieces: DataFrame, capacity: Capacity = Capacity(), length_col: str = "length",
    rows_per_group: int = 8_192,
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: gapless from 0 in each sequence.

    Pieces are dealt evenly into groups of about ``rows_per_group``, each packed
    by one task, so work and memory per task stay the same at any size; a group
    wastes a few part-filled sequences at most.  Pass a stored table: it is
    counted first.  Existing columns named like the new ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")
    groups = max(1, -(-pieces.count() // rows_per_group))
    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        lengths = table.column(length_col).to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        sequence += TaskContext.get().partitionId() << 32
        table = table.append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))
        yield from table.to_batches()

    return pieces.repartition(groups).mapInArrow(place, schema)


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: Capacity = Capacity(), end_id: int = 1,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Tokenize ``docs`` and pack them; see ``token_pieces`` and ``pack``."""
    pieces = token_pieces(docs, tokenizer_path, capacity.tokens, end_id, id_col, text_col, with_ids)
    return pack(stored(pieces, "token_pieces"), capacity)
