"""The whole pipeline on a small corpus made up here, with one planted case per stage."""

from __future__ import annotations

import os
import random
import zlib

import pytest

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    rnd = random.Random(11)
    words = [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in ("ran", "sil", "tok", "vem")]
    insults = ["grolker", "snivvish", "blatterfink", "drumpelhead", "muckwurst"]  # invented, for the test

    def text(n: int = 80) -> str:
        return " ".join(rnd.choice(words) for _ in range(n))

    docs = {i: text() for i in range(400)}
    toxic = {i for i in range(400) if i % 5 == 1}
    for i in toxic:
        docs[i] = " ".join([text(30), *(rnd.choice(insults) for _ in range(12)), text(30)])
    clean = [i for i in docs if i not in toxic]
    copied, item, leak = clean[0], text(30), clean[1]
    docs[1000] = docs[copied] + " more"
    docs[leak] = f"{text(40)} {item} {text(40)}"
    passage = "\n".join(text(12) for _ in range(8))
    first, later = clean[2], clean[3]
    docs[first], docs[later] = f"{text()}\n{passage}\n{text()}", f"{text()}\n{passage}\n{text()}"
    docs[1001], docs[1002] = None, ""
    spark.createDataFrame(
        [(i, t, "en", "web", None if t is None else len(t)) for i, t in docs.items()],
        "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(400)], "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    packed = {}
    for row in corpus_pipeline.run(spark, str(tmp_path)).collect():
        packed.setdefault(row["doc_id"], []).append(row["length"])
    # Also documents whose labels were kept from the model.
    unseen = {i for i in toxic if zlib.crc32(str(i).encode()) % 5 == 0}
    assert unseen and not toxic & set(packed)
    assert 1000 not in packed and copied in packed and leak not in packed
    assert set(clean) - {leak} <= set(packed) and {1001, 1002} <= set(packed)
    assert sum(packed[later]) < 0.8 * sum(packed[first])
