"""The manifest against a plain in-memory tree, on tables of many shapes."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from caregap.llm.jobs import manifest_job


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + 8])) for i in range(0, len(last), 8)])
    return levels


def fold(node: str, place: int, levels: list[list[str]]) -> tuple[str, str]:
    """The root from ``node`` at ``place``, and the siblings on the way."""
    siblings = ""
    for level in levels[:-1]:
        first = place - place % 8
        before, after = "".join(level[first:place]), "".join(level[place + 1:first + 8])
        siblings, node, place = siblings + before + after, digest(before + node + after), place // 8
    return node, siblings


def expected(rows: list[tuple]) -> dict:
    groups = {}
    for row in rows:  # doc_id, source, lang, n_chars, text
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    trees = {g: climb([leaf_of(r) for r in sorted(groups[g], key=lambda r: r[0])]) for g in langs}
    top = climb([trees[g][-1][0] for g in langs])
    result = {}
    for at, g in enumerate(langs):
        for place, row in enumerate(sorted(groups[g], key=lambda r: r[0])):
            leaf, text = leaf_of(row), row[4]
            if text is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            subroot, below = fold(leaf_of((*row[:4], text)), place, trees[g])
            root, above = fold(subroot, at, top)
            result[row[0]] = (leaf, trees[g][-1][0], top[-1][0], digest(below + above), root, root == top[-1][0])
    return result


@pytest.mark.parametrize("sizes", [
    {"en": 1}, {"en": 1, None: 1, "é": 1}, {"en": 8, "de": 9, None: 64}, {"en": 600, "de": 513, "fr": 512, "es": 1},
    {"en": 4200, **{f"x{i}": 2 for i in range(70)}},
])
def test_proofs_equal_a_plain_tree(spark, tmp_path, sizes):
    texts = ["A Text", "no capitals", "", None, "É only", "Ünï Cödé"]
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 100_003, None if i % 11 == 0 else "web", lang, None if i % 5 == 0 else i, texts[i % 6])
            for i, lang in enumerate(langs)]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").select(
        "doc_id", "text", "lang", "source", "n_chars").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: tuple(r)[1:] for r in manifest_job(spark, str(tmp_path)).collect()}
    assert found == expected(rows)
    assert len(rows) < 100 or not all(r[-1] for r in found.values())
