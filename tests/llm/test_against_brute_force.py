"""Operators against plain versions of what they compute, on texts made up here."""

from __future__ import annotations

import os
import random
import time
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from caregap.llm import (
    decontamination, forest_search, language_mixture, license_diagonals, line_chunks, near_duplicates, packing, repeated_passages,
    secret_ledger,
    toxic_segments,
)
from caregap.operators.components import connected_components


def _texts(n: int, seed: int, copies: float = 0.4) -> list[str]:
    """Random texts of several lines, many of them changed copies of others."""
    rng = random.Random(seed)
    texts: list[str] = []
    for _ in range(n):
        if texts and rng.random() < copies:
            words = rng.choice(texts).split(" ")
            for _ in range(rng.choice([0, 1, 2, 8])):
                words[rng.randrange(len(words))] = f"w{rng.randrange(500)}"
            texts.append(" ".join(words))
        else:
            texts.append("\n".join(" ".join(f"w{rng.randrange(500)}" for _ in range(rng.randint(1, 9)))
                                   for _ in range(rng.randint(1, 14))))
    return texts


def _table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def _versions(n: int, seed: int) -> list[str]:
    """Versions of one text, most pairs of which lie close to the threshold."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(5000)}" for _ in range(120)]
    texts = []
    for _ in range(n):
        words = list(base)
        for at in rng.sample(range(120), rng.randint(2, 14)):
            words[at] = f"w{rng.randrange(5000)}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("make, size", [(_texts, 2), (_texts, 5), (_versions, 2), (_versions, 5)])
def test_near_duplicates(spark, make, size):
    texts = make(250, size)
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))})
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    found = near_duplicates.near_duplicate_groups(_table(spark, texts), 80, size).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == {
        i: (len(sets[i]), root(i)) for i in range(len(texts))}


def test_large_companies_lose_few_links(spark, monkeypatch):
    texts = _versions(250, 3)
    exact = {r["doc_id"]: r["component_id"]
             for r in near_duplicates.near_duplicate_groups(_table(spark, texts), 80, 2).collect()}
    pairs, search = [], near_duplicates._next_leaders

    def counted(placed, turn):
        found = search(placed, turn)
        pairs.append((found.count(), placed.select("doc_id").distinct().count()))
        return found

    monkeypatch.setattr(near_duplicates, "COMPANY", 20)
    monkeypatch.setattr(near_duplicates, "_next_leaders", counted)
    found = near_duplicates.near_duplicate_groups(_table(spark, texts), 80, 2).collect()
    grouped = [i for i, component in exact.items() if i != component]
    assert sum(r["component_id"] == exact[r["doc_id"]] for r in found if r["doc_id"] in grouped) >= 0.9 * len(grouped)
    assert pairs and all(n <= near_duplicates.BANDS * docs for n, docs in pairs)


def test_large_companies_lose_no_link(spark, monkeypatch):
    table = _table(spark, _versions(400, 8))
    exact = near_duplicates.near_duplicate_groups(table, 80, 2).collect()
    monkeypatch.setattr(near_duplicates, "COMPANY", 5)
    assert sorted(near_duplicates.near_duplicate_groups(table, 80, 2).collect()) == sorted(exact)


def test_the_search_by_differences_pairs_few_documents_that_are_not_similar(spark, monkeypatch):
    texts, pairs, search = _versions(300, 5), [], near_duplicates._sharing_differences

    def counted(compared, percent):
        found = search(compared, percent)
        pairs.append(found.count())
        return found

    monkeypatch.setattr(near_duplicates, "_sharing_differences", counted)
    near_duplicates.near_duplicate_groups(_table(spark, texts), 80, 5).collect()
    assert len(pairs) == 1 and pairs[0] <= 2 * len(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201), (5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 200: 200, 201: 200}


def _cuts(lines: list[str], hashes: dict[str, int]) -> list[int]:
    turned = lambda h: ((h << 1) | (h >> 63)) & (2**64 - 1)
    signed = lambda h: h - 2**64 if h >= 2**63 else h
    own = [hashes[line] % 2**64 for line in lines]
    rolled = [signed(turned(before) ^ h) for before, h in zip([0, *own], own)]
    ends = [i + 1 for i in range(1, len(lines) - 2) if rolled[i] < rolled[i - 1] and rolled[i] < rolled[i + 1]]
    return [0, *ends, len(lines)]


def test_repeated_line_chunks(spark):
    texts = _texts(200, 3)
    shared = "a passage of\nseveral lines that\nstands in many\ntexts at different\nplaces and is\nalways the same"
    texts = [f"{t}\n{shared}" if i % 5 == 0 else f"{shared}\n{t}" if i % 7 == 0 else t for i, t in enumerate(texts)]
    lines = sorted({line for t in texts for line in t.split("\n")})
    hashes = {r["line"]: r["h"] for r in spark.createDataFrame([(x,) for x in lines], "line string").select(
        "line", F.xxhash64("line").alias("h")).collect()}
    seen: set[tuple[str, ...]] = set()
    chunks: set[tuple[str, ...]] = set()
    expected, by_chunks = [], []
    for text in texts:
        own = text.split("\n")
        cuts = _cuts(own, hashes)
        gone, in_chunks, start = set(), set(), 0
        repeats = []
        for i in range(1, len(own)):
            repeats.append((own[i - 1], own[i]) in seen)
            seen.add((own[i - 1], own[i]))
        for i in range(1, len(own) + 1):
            if i == len(own) or not repeats[i - 1]:  # lines start..i-1 are a run
                if i - start > 1 and len(" ".join(own[start:i]).split()) > 50:
                    gone |= set(range(start, i))
                for a, b in zip(cuts, cuts[1:]):
                    if b - a > 1 and start <= a and b <= i:
                        gone |= set(range(a, b))
                start = i
        for a, b in zip(cuts, cuts[1:]):
            if b - a > 1 and tuple(own[a:b]) in chunks:
                in_chunks |= set(range(a, b))
            chunks.add(tuple(own[a:b]))
        assert in_chunks <= gone
        expected.append("\n".join(line for i, line in enumerate(own) if i not in gone))
        by_chunks.append("\n".join(line for i, line in enumerate(own) if i not in in_chunks))
    found = line_chunks.drop_repeated_chunks(_table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == expected
    assert expected != by_chunks != texts


def test_long_repeated_lines_go_whole(spark):
    rng = random.Random(11)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    around = lambda: [line(9) for _ in range(5)]
    passages = [[line(60 // n) for _ in range(n)] for n in (1, 2, 3, 4, 5, 6) for _ in range(5)]
    passages.append(["\u6f22\u5b57" * 30])
    short = [line(20), line(20)]
    texts, expected = [], []
    for passage in passages:
        before, after = around(), around()
        texts.append("\n".join([*around(), *passage, *around()]))
        expected.append(texts[-1])
        texts.append("\n".join([*before, *passage, *after]))
        expected.append("\n".join([*before, *after]))
    texts += ["\n".join([*around(), *short, *around()]), "\n".join([*around(), short[0], line(5), *around()])]
    expected += texts[-2:]
    found = line_chunks.drop_repeated_chunks(_table(spark, texts)).orderBy("doc_id").collect()
    assert [r["text"] for r in found] == expected
    assert [r["removed_lines"] for r in found][1:-2:2] == [len(p) for p in passages]


def test_rows_of_one_id_lose_their_own_repeats(spark):
    passage = "\n".join(" ".join(f"p{i}x{j}" for j in range(20)) for i in range(4))
    other = "\n".join(" ".join(f"o{i}x{j}" for j in range(20)) for i in range(6))
    table = spark.createDataFrame([(1, passage), (2, f"new\n{passage}"), (2, other), (2, other)], "doc_id long, text string")
    found = line_chunks.drop_repeated_chunks(table).collect()
    assert sorted(r["text"] for r in found) == sorted([passage, "new", other, other])


def test_short_items_in_long_texts(spark):
    items = spark.createDataFrame([(1, "Red fox?"), (2, "blue"), (3, "one two three four"), (4, "a b c d e f"), (5, "fox red")],
                                  "item_id long, text string")
    texts = ["there was a red fox in the green wood", "blue", "so one two three four five", "x a b c d e f y", "one two four three"]
    found = decontamination.contained_items(_table(spark, texts), items).collect()
    assert {(r["doc_id"], r["item_id"], r["containment"]) for r in found} == {(0, 1, 1.0), (1, 2, 1.0), (2, 3, 1.0), (3, 4, 1.0)}


def test_packing_is_whole_and_tight(spark):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    from tokenizers import Tokenizer

    from caregap.llm.jobs import tokenizer_file

    texts = [*_texts(300, 4), "word " * 700, "don't stop now\tor\r\never", "x" * 3000]
    capacity = packing.Capacity(tokens=256, documents=8)
    pieces = packing.pack_documents(_table(spark, texts), tokenizer_file(), capacity, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    by_doc: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["piece"])):
        assert p["start"] == len(by_doc.setdefault(p["doc_id"], []))
        by_doc[p["doc_id"]] += p["ids"]
    assert by_doc == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    sequences: dict[int, list] = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in sequences.values():
        parts.sort()
        assert len(parts) <= 8 and [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts) <= 256


@pytest.mark.parametrize("choose", ["norm", "dot"])
def test_every_capacity_holds(choose):
    lengths = np.random.default_rng(1).integers(1, 101, 500)
    capacity = packing.Capacity(100, 5, 6000, (1.0, 0.1, 0.1), choose)
    lengths = np.minimum(lengths, 77)
    sequence, offset = packing.best_fit(lengths, capacity)
    for s in set(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 5 and (own ** 2).sum() <= 6000
        assert sorted(offset[sequence == s]) == sorted(offset[sequence == s]) and offset[sequence == s].min() == 0


def test_maximal_segments():
    def plain(scores, at=0):
        """The best segment, then the same to its left and right."""
        best = max(((sum(scores[i:j]), i - j, i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   key=lambda t: (t[0], t[1]), default=(0, 0, 0, 0))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return plain(scores[:i], at) + [(at + i, at + j, best[0])] + plain(scores[j:], at + j)

    rng = random.Random(5)
    for _ in range(300):
        # Distinct sums, so that no two segments tie.
        scores = [rng.uniform(-3, 2) for _ in range(rng.randint(0, 14))]
        found = toxic_segments.maximal_segments(np.array(scores))
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in plain(scores)]


def test_segment_scan_is_linear():
    """Falling totals keep every hit apart, the case that needs most looking back."""
    def steps(n):
        scores = np.tile([1.0, -1.5], n)
        found = toxic_segments.maximal_segments(scores)
        assert len(found) == n
        started = time.process_time()
        for _ in range(3):
            toxic_segments.maximal_segments(scores)
        return time.process_time() - started

    steps(1000)
    assert steps(40_000) < 8 * steps(10_000)


def test_toxicity_is_learned(spark):
    # Made-up texts; a "bad" word marks the toxic ones.
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words = [f"w{rng.randrange(300)}" if rng.random() < 0.2 else rng.choice("abcdefgh") * 3 for _ in range(60)]
        if i % 4 == 0:
            for at in rng.sample(range(60), 4):
                words[at] = rng.choice(["badly", "badness", "awful"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxic_segments.fit(table, table.where("doc_id < 400"))
    found = toxic_segments.score_documents(table, model).where("doc_id >= 400").collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 4 == 0) for r in found) >= 195


def test_mixed_languages(spark):
    # Made-up languages with letters of their own.
    letters = {"one": "abcdef", "two": "defghi", "three": "klmnop"}
    rng = random.Random(7)
    speak = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(n))
    rows = [(i, speak(lang, 40), lang) for i, lang in enumerate(list(letters) * 30)]
    rows += [(1000, speak("one", 60) + " " + speak("three", 30), None), (1001, "12 34 !", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_mixture.identify(
        table, language_mixture.fit(table.where("doc_id < 60"))).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows if lang)
    assert [s["lang"] for s in found[1000]["languages"]] == ["one", "three"]
    assert abs(found[1000]["score"] - 2 / 3) < 0.05
    assert found[1001]["lang_pred"] == "und"


def test_neighbours_have_high_recall(spark):
    vectors = np.random.default_rng(8).normal(size=(3000, 16)).astype("float32")
    vectors[100:400] = vectors[100]  # a large group of copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = forest_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=10).toPandas()
    exact = vectors.astype(float) @ vectors.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = 0
    for query, rows in found.groupby("query_id"):
        assert sorted(rows["rank"]) == list(range(1, 11))
        hits += len(set(rows.vec_id) & set(np.argsort(-exact[query], kind="stable")[:10]))
    assert hits >= 0.9 * 60 * 10


def test_neighbours_in_blocks(spark):
    vectors = np.random.default_rng(12).normal(size=(1500, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole, split = (
        forest_search.nearest_neighbours(table, F.col("vec_id") % 5 == 0, k=5, block_rows=n).select(
            "query_id", "rank", "vec_id").orderBy("query_id", "rank").collect() for n in (20_000, 40))
    assert len(whole) == 300 * 5 and whole == split


def test_memory_for_many_queries_of_one_leaf():
    points = np.random.default_rng(13).normal(size=(4000, 4))
    rows = pa.array(points.tolist())
    ids = pa.array(range(4000))
    tracemalloc.start()
    found = forest_search._best_of(pa.table({"head": ids, "v": rows}), pa.table({"id": ids, "v": rows}), 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4000 * 4000 * 8  # less than all scores at once
    exact = np.argsort(-(points @ points.T), axis=1, kind="stable")[:, :3]
    assert (found["id"].to_numpy().reshape(-1, 3) == exact).all()


def test_secrets_are_scanned_once(spark, tmp_path):
    # Made-up credentials.
    key, hexes = "AKIA" + "B7" * 8, "0123456789abcdef" * 2
    first = spark.createDataFrame([("a", f'token = "{hexes}" {key}'), ("b", "nothing"), ("c", "nothing")],
                                  "path string, text string")
    ledger = str(tmp_path / "ledger")
    rules = secret_ledger.DEFAULT_RULES
    secret_ledger.scan_versions(first.where("path = 'b'"), None, rules)
    spark.createDataFrame([], secret_ledger.LEDGER_SCHEMA).write.parquet(ledger)
    found = {r["path"]: r["secrets"] for r in secret_ledger.scan_versions(first, ledger, rules[:2]).collect()}
    assert [(s["kind"], s["start"], s["end"]) for s in found["a"]] == [("assign", 0, 41), ("access", 43, 63)]
    assert found["b"] == found["c"] == []
    ledger_rows = spark.read.parquet(ledger)
    assert ledger_rows.count() == 2
    again = secret_ledger.scan_versions(first.union(first.selectExpr("'d'", "text").limit(1)), ledger, rules[:3])
    found = {r["path"]: [s["kind"] for s in r["secrets"]] for r in again.collect()}
    assert found["a"] == found["d"] == ["assign", "hex", "access"]
    assert sorted(len(r["rules"]) for r in spark.read.parquet(ledger).collect()) == [1, 1, 2, 2]


def test_licence_with_an_added_word(spark):
    text = "Intro. This work is now licensed under the GNU General Public License, version 3. CC-BY; all rights reserved"
    found = {(r["label"], r["start"], r["end"]) for r in license_diagonals.license_spans(_table(spark, [text])).collect()}
    assert {("gpl", 9, 12), ("cc-by", 14, 16), ("reserved", 16, 19)} <= found
    assert any(label == "gpl-notice" for label, *_ in found)


def test_repeated_passages(spark):
    rng = random.Random(9)
    texts = _texts(150, 10) + ["é" * 60, "é" * 70, "a" * 49, "a" * 49, "b" * 50, "b" * 50, "ab" * 90, "ab" * 40]
    texts += [texts[rng.randrange(100)][:rng.randrange(300)] + "tail" for _ in range(20)]
    seen: set[bytes] = set()
    expected = {}
    for i, text in enumerate(texts):
        raw = text.encode()
        windows = [raw[k:k + 50] for k in range(len(raw) - 49)]
        gone = bytearray(len(raw))
        for k, window in enumerate(windows):
            if window in seen:
                gone[k:k + 50] = b"\x01" * 50
        seen.update(windows)
        runs = sum(1 for k, g in enumerate(gone) if g and not (k and gone[k - 1]))
        expected[i] = (len(raw), sum(gone), runs, bytes(c for c, g in zip(raw, gone) if not g))
    found = repeated_passages.drop_repeated_passages(_table(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found} == expected
