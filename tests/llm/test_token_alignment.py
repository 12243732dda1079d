"""Token alignment against a plain version that compares every end."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest

from caregap.llm.common import BATCH_ROWS, stored
from caregap.llm.jobs import token_alignment_job, tokenizer_file
from caregap.llm.token_alignment import ByteLevelTokenizer, PieceTokenizer

TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "Größe, naïveté und ein Straßenbahnführerstand", None, "", " ",
    "two  spaces   three\n\nlines\tand tabs ", "日本語のテキスト と emoji 👩‍👩‍👧 \u0000 end", "<|endoftext|> <s> </s> <unk> <0x41>",
    "a ▁ sign of the pieces", "antidisestablishmentarianism " * 300, "The quick brown fox jumps over the lazy dog.",
    "x" * 3_000, " leading space", "can't won't I'll 12345 3.14159",
]


@pytest.fixture(scope="module")
def sides():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    return ByteLevelTokenizer(tokenizer_file("byte_bpe_50k.json")), PieceTokenizer(tokenizer_file("piece_bpe_32k.model"))


def plain(text: str | None, sides) -> tuple[int, int, list[tuple[list[int], list[int]]]]:
    """Numbers of tokens, and the groups between ends that both sides share."""
    if not text:
        return 0, 0, []
    ids = [side.encode(text) for side in sides]
    ends = []
    for side, own in zip(sides, ids):
        at, mine = 0, {}
        for n, i in enumerate(own, 1):
            at += len(side.tokens[i])
            mine[at] = n
        if b"".join(side.tokens[i] for i in own) != (" " + text).encode():
            return 0, 0, []
        ends.append(mine)
    groups, i, j = [], 0, 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append((ids[0][i:ends[0][end]], ids[1][j:ends[1][end]]))
        i, j = ends[0][end], ends[1][end]
    return len(ids[0]), len(ids[1]), groups


def test_job_equals_a_plain_version(spark, tmp_path, sides):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    aligned = [plain(text, sides) for text in TEXTS]
    counts = Counter((a[-1], b[-1]) for *_, groups in aligned for a, b in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    expected = {}
    for doc_id, (n_a, n_b, groups) in enumerate(aligned):
        links = [counts[a[-1], b[-1]] for a, b in groups]
        listed = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected[doc_id] = (
            n_a, n_b, len(groups), len(groups), sum(n == best[b[-1]] for n, (_, b) in zip(links, groups)), sum(links),
            hashlib.sha256(listed.encode()).hexdigest() if n_a else "")
    assert {r["doc_id"]: tuple(r)[1:] for r in token_alignment_job(spark, str(tmp_path)).collect()} == expected
    assert expected[8][0] == 0 and expected[7][0] > 0


def test_empty_table(spark, tmp_path, sides):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment_job(spark, str(tmp_path)).collect() == []


def test_both_encoders_agree(sides):
    texts = [text for text in TEXTS if text] + [" " * 1_500_000 + "end", "word \n" * 40_000]
    for text in texts:
        whole = sides[0]._for_long_texts.encode(" " + text, add_special_tokens=False).ids
        assert sides[0].encode(text) == whole
    assert b"".join(sides[0].tokens[i] for i in sides[0].encode(texts[-1])) == (" " + texts[-1]).encode()


def test_long_rows_reach_python_few_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"id": [batch.num_rows]})

    before = spark.conf.get(BATCH_ROWS)
    rows = spark.range(0, 1_000, 1, 2).mapInArrow(sizes, "id long")
    assert {r["id"] for r in stored(rows, "batch_sizes", batch_rows=100).collect()} == {100}
    assert spark.conf.get(BATCH_ROWS) == before
