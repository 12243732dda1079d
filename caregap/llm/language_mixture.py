"""Identify the languages of texts that may mix several.

Each language has a model of the letters that follow two others, learned from
labelled texts.  A text's words are draws from an unknown mixture of languages;
expectation-maximisation estimates its proportions.  Languages enter the
mixture one at a time, as long as the gain in likelihood exceeds a penalty that
grows with the logarithm of the text's length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caregap.llm.common import id_and_text

WORD = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"


def trigrams(word: str) -> list[str]:
    padded = f"  {word} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of a letter after two others, per language."""

    languages: tuple[str, ...]
    trigrams: dict[str, np.ndarray]
    unseen: np.ndarray

    def word(self, word: str) -> np.ndarray:
        return sum((self.trigrams.get(t, self.unseen) for t in trigrams(word)), np.zeros(len(self.languages)))


def fit(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
    per_language: int = 5_000, max_trigrams: int = 200_000,
) -> LanguageModel:
    """Learn from about ``per_language`` labelled texts of each language.

    Texts are chosen by a hash of their id.  The ``max_trigrams`` commonest
    letter sequences are kept.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                        F.xxhash64(F.col(id_col)).alias("at")).where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), {}, np.zeros(0))
    keep = F.coalesce(*[F.when(F.col("lang") == k, F.lit(per_language / n)) for k, n in sizes.items()])
    chosen = known.where(F.pmod("at", F.lit(1_000_000)) < keep * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = {}
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                words.setdefault(lang, Counter()).update(WORD.findall(text.as_py().lower()))
            counts = Counter()
            for lang, found in words.items():
                for word, n in found.items():
                    for t in trigrams(word):
                        counts[lang, t] += n
            yield pa.RecordBatch.from_arrays(
                [pa.array([k for k, _ in counts], pa.string()), pa.array([t for _, t in counts], pa.string()),
                 pa.array(list(counts.values()), pa.int64())], ["lang", "trigram", "n"])

    counted = chosen.select("text", "lang").mapInArrow(count, "lang string, trigram string, n long")
    table = counted.groupBy("trigram").agg(F.collect_list(F.struct("lang", "n")).alias("by"),
                                           F.sum("n").alias("n"))
    rows = table.orderBy(F.desc("n"), "trigram").limit(max_trigrams).select("trigram", "by").collect()
    column = {k: i for i, k in enumerate(languages)}
    seen = np.zeros((len(rows), len(languages)))
    for i, row in enumerate(rows):
        for part in row["by"]:
            seen[i, column[part["lang"]]] += part["n"]
    # Each letter after its two predecessors, smoothed towards rare letters.
    contexts: dict[str, np.ndarray] = {}
    for i, row in enumerate(rows):
        contexts[row["trigram"][:2]] = contexts.get(row["trigram"][:2], 0) + seen[i]
    logs = {row["trigram"]: np.log((seen[i] + 0.05) / (contexts[row["trigram"][:2]] + 5.0))
            for i, row in enumerate(rows)}
    return LanguageModel(languages, logs, np.full(len(languages), math.log(0.01)))


def proportions(likelihoods: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, float]:
    """Mixture proportions by expectation-maximisation, and their log-likelihood."""
    top = likelihoods.max(axis=1)
    weight = np.exp(likelihoods - top[:, None])
    share = np.full(weight.shape[1], 1 / weight.shape[1])
    for _ in range(rounds):
        mixed = weight * share
        new = (mixed / mixed.sum(axis=1)[:, None]).mean(axis=0)
        done = np.abs(new - share).max() < 1e-4
        share = new
        if done:
            break
    return share, float(np.log(weight @ share + 1e-300).sum() + top.sum())


def mixture(likelihoods: np.ndarray, penalty: float = 3.0) -> dict[int, float]:
    """Proportion of each language that a text is judged to hold.

    ``likelihoods`` has a row per word.  A language joins if it raises the
    log-likelihood by more than ``penalty`` times the logarithm of the words.
    """
    totals = likelihoods.sum(axis=0)
    chosen = [int(totals.argmax())]
    share, reached = np.ones(1), float(totals.max())
    price = penalty * math.log(len(likelihoods) + 1)
    best = likelihoods.max(axis=1).sum()
    while len(chosen) < likelihoods.shape[1] and best - reached > price:
        tried = [(proportions(likelihoods[:, [*chosen, k]]), k)
                 for k in range(likelihoods.shape[1]) if k not in chosen]
        (new, value), k = max(tried, key=lambda t: t[0][1])
        if value - reached <= price:
            break
        chosen.append(k)
        share, reached = new, value
    return dict(zip(chosen, share.tolist()))


def identify(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
    penalty: float = 3.0,
) -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` and ``languages`` (name and share) of every text.

    The prediction is the language of the largest share, which is the score.
    A null text, one without letters, or any text under a model that knows no
    language is ``und`` with score 0.
    """
    texts = id_and_text(docs, id_col, text_col)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place: dict[str, int] = {}
        rows = np.zeros((0, len(model.languages)))
        for batch in batches:
            found = []
            for text in batch.column("text"):
                words = WORD.findall(text.as_py().lower())
                if not model.languages or not any(c.isalpha() for w in words for c in w):
                    found.append([])
                    continue
                if len(place) > 500_000:
                    place, rows = {}, rows[:0]
                new = list(set(words).difference(place))
                if new:
                    at = len(place)
                    place.update(zip(new, range(at, at + len(new))))
                    if at + len(new) > len(rows):
                        rows = np.concatenate([rows[:at], np.zeros((at + 2 * len(new) + 1000, rows.shape[1]))])
                    rows[at:at + len(new)] = [model.word(w) for w in new]
                own = rows[np.fromiter(map(place.__getitem__, words), np.int64, len(words))]
                shares = sorted(mixture(own, penalty).items(), key=lambda s: (-s[1], s[0]))
                found.append([{"lang": model.languages[k], "share": min(1.0, s)} for k, s in shares])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.array([f[0]["lang"] if f else UNDETERMINED for f in found], pa.string()),
                 pa.array([f[0]["share"] if f else 0.0 for f in found], pa.float64()),
                 pa.array(found, SHARES)], ["doc_id", "lang_pred", "score", "languages"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        name, f"doc_id {kind}, lang_pred string, score double, languages array<struct<lang:string,share:double>>"
    ).withColumnRenamed("doc_id", id_col)


SHARES = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
