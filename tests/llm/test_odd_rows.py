"""Every operator gives its defined result on odd rows and on empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from caregap.llm import (
    decontamination, forest_search, language_mixture, license_diagonals, line_chunks, near_duplicates,
    merkle_manifest, packing, repeated_passages, secret_ledger, token_alignment, toxic_segments, url_reputation,
)
from caregap.llm.jobs import tokenizer_file

def proofs(docs):
    rows = docs.withColumn("digest", merkle_manifest.leaf_digest("doc_id", "lang", "text"))
    manifest = merkle_manifest.build_manifest(rows, group="lang", order="doc_id", leaf="digest")
    found = merkle_manifest.extract_proofs(manifest)
    assert found.where(merkle_manifest.fold_proof("leaf", "proof") != F.lit(manifest.root())).isEmpty()
    return found.select("row.doc_id")


def aligned(docs):
    return token_alignment.align_tokens(
        docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


MODEL = toxic_segments.SegmentModel({"awful$": 6.0})

#: Operator, and whether it returns one row for each row it is given.
OPERATORS = {
    "secrets": (lambda d: secret_ledger.scan_versions(d, path_col="doc_id"), True),
    "toxicity": (lambda d: toxic_segments.score_documents(d, MODEL), True),
    "toxic rows": (lambda d: toxic_segments.drop_toxic(d, MODEL), True),
    "licences": (license_diagonals.license_spans, False),
    "near-duplicates": (near_duplicates.near_duplicate_groups, True),
    "line chunks": (line_chunks.drop_repeated_chunks, True),
    "languages": (lambda d: language_mixture.identify(d, language_mixture.fit(d)), True),
    "proofs": (proofs, True),
    "aligned tokens": (aligned, True),
    "urls": (lambda d: url_reputation.judge_urls(d.withColumn("path", F.lit(1)), url_col="text"), True),
    "packing": (lambda d: packing.pack_documents(d, tokenizer_file()).where("piece = 0"), True),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows(odd_docs, name):
    if name in ("packing", "aligned tokens") and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    operator, row_for_row = OPERATORS[name]
    result = operator(odd_docs).collect()
    if row_for_row:
        assert len(result) == odd_docs.count()
        ids = [r["doc_id"] for r in odd_docs.collect()]
        assert sorted(str(r["doc_id"]) for r in result) == sorted(map(str, ids))
    assert operator(odd_docs.limit(0)).collect() == []


def test_leaks_of_odd_rows(spark, odd_docs):
    items = spark.createDataFrame(
        [(1, "the same words in two rows and a second line"), (1, None), (2, ""), (None, "a text without an id")],
        "item_id long, text string")
    found = decontamination.contained_items(odd_docs, items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 1), (7, 1)} and len(found) == 2
    assert decontamination.contained_items(odd_docs.limit(0), items).count() == 0
    assert decontamination.contained_items(odd_docs, items.limit(0)).count() == 0


def test_passages_of_odd_rows(spark, odd_docs):
    found = repeated_passages.drop_repeated_passages(odd_docs).collect()
    assert len(found) == odd_docs.where("doc_id IS NOT NULL").count()
    assert {r["doc_id"] for r in found if r["n_removed"]} == {7}
    assert repeated_passages.drop_repeated_passages(odd_docs.limit(0)).count() == 0


def test_neighbours_of_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [nan, 1.0]), (5, [inf, 1.0]),
            (6, [0.0, 0.0]), (7, [None, 1.0]), (8, []), (9, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (1, [1.0, 0.0])]
    vectors = spark.createDataFrame([(*r, 3) for r in rows], "vec_id long, embedding array<float>, v int")
    found = forest_search.nearest_neighbours(vectors, F.col("vec_id") % 2 == 0, k=5)
    assert sorted(tuple(r) for r in found.collect()) == [
        (0, 1, 1, 1.0), (0, 2, 2, 0.5), (2, 1, 0, 0.5), (2, 2, 1, 0.5)]
    assert forest_search.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0
