"""Licence spans and benchmark leaks against plain searches, on edited and unspaced texts."""

from __future__ import annotations

import os
import random
import re
import tempfile

import pytest

from caregap.llm import decontamination, jobs, license_diagonals

TEXTS = "doc_id long, text string"


def test_notices_with_a_word_added_anywhere(spark):
    edited, wanted = [], []
    for template in license_diagonals.NOTICES:
        words = template.text.split()
        for place in range(1, len(words)):
            edited.append((len(edited), " ".join([*"some words before".split(), *words[:place], "hereby",
                                                  *words[place:], "and the text of this license goes on"])))
            wanted.append(template.label)
    found = {(r["doc_id"], r["label"]) for r in license_diagonals.license_spans(
        spark.createDataFrame(edited, TEXTS)).collect()}
    missed = [(label, edited[i][1]) for i, label in enumerate(wanted) if (i, label) not in found]
    assert not missed


def test_scattered_licence_words_are_no_notice(spark):
    rng = random.Random(2)
    pairs = ["the license", "a copy of", "free software", "you may", "permission is", "without restriction"]
    texts = [(i, " ".join(rng.choice(pairs + ["rain", "green hills", "seven"]) for _ in range(400))) for i in range(20)]
    assert license_diagonals.license_spans(spark.createDataFrame(texts, TEXTS)).count() == 0


def test_licence_phrases_equal_a_plain_search(spark):
    rng = random.Random(3)
    vocabulary = ["CC", "by", "all", "rights", "Reserved", "general", "public", "license", "é", "x9"]
    texts = [(i, rng.choice([" ", "-", "\n", "_"]).join(rng.choice(vocabulary) for _ in range(rng.randrange(120))))
             for i in range(150)] + [(150, None), (151, ""), (152, "--"), (153, "cc by"), (154, "all rights reserved " * 500)]
    folder = tempfile.mkdtemp(prefix="caregap-licences-")
    spark.createDataFrame(texts, TEXTS).write.parquet(os.path.join(folder, "documents.parquet"))
    rows = {r["doc_id"]: r for r in jobs.license_job(spark, folder).collect()}
    assert len(rows) == len(texts)
    for i, text in texts:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, t.label) for t in license_diagonals.PHRASES for k in range(len(words))
                  if words[k:k + len(t.text.split())] == t.text.split()]
        starts = [k for k, _ in places]
        row = rows[i]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_leaks_in_text_without_spaces(spark):
    item = "日本の首都はどこですか。東京は日本の首都であり、最大の都市です。"
    thai = "กรุงเทพมหานครเป็นเมืองหลวงของประเทศไทย"
    docs = [(0, f"これは長い文章の一部です{item}そして続きます"), (1, "日本の天気は今日も良いです。東京は暑いでしょう。"),
            (2, f"ข้อความ{thai}และอื่นๆ"), (3, item[:12])]
    found = decontamination.contained_items(
        spark.createDataFrame(docs, TEXTS), spark.createDataFrame([(7, item), (8, thai)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(0, 7), (2, 8)}


@pytest.mark.parametrize("share", [0.5, 0.8, 1.0])
def test_leaks_equal_a_plain_comparison(spark, share):
    rng = random.Random(4)
    items = [(i, " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(1, 40)))) for i in range(60)]
    docs = []
    for i in range(120):
        words = [rng.choice("abcdefgh") for _ in range(rng.randrange(60))]
        copied = rng.choice(items)[1].split()
        if len(copied) > 8 and rng.random() < 0.5:
            copied[rng.randrange(len(copied))] = "changed"
        words[len(words) // 2:len(words) // 2] = copied
        docs.append((i, " ".join(words)))

    def runs(text, size):
        words = text.split()
        return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}

    expected = set()
    for item, text in items:
        size = min(5, len(text.split()))
        grams = runs(text, size)
        expected |= {(doc, item) for doc, body in docs if len(grams & runs(body, size)) >= share * len(grams) - 1e-9}
    found = decontamination.contained_items(
        spark.createDataFrame(docs, TEXTS), spark.createDataFrame(items, "item_id long, text string"),
        min_containment=share)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
