"""Find toxic passages as maximum-scoring segments and score documents by them.

A model holds the words and word beginnings that labelled toxic documents use
more than clean ones, each with its log-odds smoothed by a Dirichlet prior in
proportion to its overall frequency.  Over a document's words these log-odds,
with a small loss for every other word, form a sequence whose maximal scoring
segments are found in linear time.  Extreme-value statistics say how often a
clean text of that length would hold a segment as strong; what remains of the
segments after that correction is summed and turned into a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from caregap.llm.common import fold_of, id_and_text, stored

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that count as evidence besides whole words.
BEGINNINGS = (7, 6, 5, 4, 3)


def evidence_of(word: str) -> list[str]:
    """What a word may be known by, most specific first."""
    return [word + "$", *(word[:n] for n in BEGINNINGS if len(word) > n)]


@dataclass(frozen=True)
class SegmentModel:
    """Scores of evidence, and the calibration of segments and documents."""

    odds: dict[str, float]
    other: float = -0.01
    scale: float = 0.01  # K of the extreme-value law; its lambda is 1 for log-odds
    slope: float = 1.0
    intercept: float = -1.0

    def score_words(self, words: list[str], memory: dict[str, float]) -> np.ndarray:
        if len(memory) > 200_000:
            memory.clear()
        for word in set(words).difference(memory):
            memory[word] = next((self.odds[e] for e in evidence_of(word) if e in self.odds), self.other)
        scores = np.fromiter(map(memory.__getitem__, words), float, len(words))
        for i in np.flatnonzero(scores > 0).tolist():
            if i and words[i] == words[i - 1]:
                scores[i] = 0.0  # a word said again at once is no new evidence
        return scores

    def surplus(self, segment_score: float, n_words: int) -> float:
        """Score beyond what a clean text of this length would reach by chance."""
        return max(0.0, segment_score - math.log(max(self.scale * n_words, 1.0)))

    def probability(self, surplus: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, self.slope * surplus + self.intercept))))


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end exclusive, score), in order.

    Each candidate remembers the nearest one before it that began lower, the only
    one that could take it in; those between are never looked at again, so the
    scan is linear.  Positions without a positive score are skipped over by running
    totals.
    """
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    # Start, end, total before, total at end, and the nearest candidate that began lower.
    found: list[tuple[int, int, float, float, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, after = i, totals[i], totals[i + 1]
        lower = len(found) - 1
        while lower >= 0:
            if found[lower][2] >= before:
                lower = found[lower][4]
            elif found[lower][3] >= after:
                break
            else:  # this one and all since then become one segment
                start, _, before, _, further = found[lower]
                del found[lower:]
                lower = further
        found.append((start, i + 1, before, after, lower))
    return [(start, end, float(after - before)) for start, end, before, after, _ in found]


def fit(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    label_col: str = "toxic", per_class: int = 10_000, max_evidence: int = 50_000,
    prior_share: float = 0.02, min_count: int = 5, min_z: float = 2.5,
    min_odds: float = 1.5,
) -> SegmentModel:
    """Learn from at most ``per_class`` labelled documents of each class.

    Half of them give the log-odds, the other half the calibration.  The model
    keeps the ``max_evidence`` most significant pieces of evidence.  The prior
    weighs as much as ``prior_share`` of all words.  A word counts once after
    each different word, so that copies of a text do not mislead.  Without
    examples of both classes every document scores low.
    """
    known = labels.select(F.col(id_col).alias("doc_id"), F.col(label_col).alias("label")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)")
    order = F.xxhash64("doc_id")
    chosen = known.where("label = 1").orderBy(order, "doc_id").limit(per_class).union(
        known.where("label = 0").orderBy(order, "doc_id").limit(per_class)).dropDuplicates(["doc_id"])
    share = {row["label"]: row["count"] for row in known.groupBy("label").count().collect()}
    # At most twice `per_class` ids: small enough to send to every executor.
    examples = stored(
        id_and_text(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
        .select("text", "label", fold_of(F.concat_ws("-", F.lit("half"), "doc_id"), 2).alias("half")),
        "labelled_texts")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = WORD.findall(text.lower())
                found.update(zip(words, ["", *words], [label] * len(words)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f[k] for f in found], kind) for k, kind in enumerate(
                    (pa.string(), pa.string(), pa.int32()))], ["word", "before", "label"])

    words = examples.where("half = 0").mapInArrow(
        pairs, "word string, before string, label int"
    ).distinct().groupBy("word").agg(F.count_if(F.col("label") == 0).alias("clean"),
                                     F.count_if(F.col("label") == 1).alias("toxic"))
    known_by = F.array(F.lit(""), F.concat("word", F.lit("$")), *[
        F.when(F.length("word") > n, F.substring("word", 1, n)) for n in BEGINNINGS])
    counted = words.select(F.explode(F.array_compact(known_by)).alias("evidence"), "clean", "toxic").groupBy(
        "evidence").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    counted = stored(counted.where(f"evidence = '' OR clean + toxic >= {min_count}"), "toxic_evidence")
    whole = counted.where("evidence = ''").first()
    if whole is None or not whole["clean"] or not whole["toxic"] or len(share) < 2:
        return SegmentModel({}, intercept=-4.0)
    n_clean, n_toxic = whole["clean"], whole["toxic"]

    prior_words = prior_share * (n_clean + n_toxic)
    prior = prior_share * (F.col("clean") + F.col("toxic"))
    clean, toxic = F.col("clean") + prior, F.col("toxic") + prior
    odds = F.log(toxic / (n_toxic + prior_words - toxic)) - F.log(clean / (n_clean + prior_words - clean))
    strongest = counted.where("evidence <> ''").select(
        "evidence", odds.alias("odds"), (odds / F.sqrt(1 / toxic + 1 / clean)).alias("z")
    ).where((F.col("z") >= min_z) & (F.col("odds") >= min_odds)).orderBy(F.desc("z"), "evidence").limit(max_evidence)
    model = SegmentModel({row["evidence"]: row["odds"] for row in strongest.collect()})
    return _calibrated(model, examples, share)


def _calibrated(model: SegmentModel, examples: DataFrame, share: dict[int, int]) -> SegmentModel:
    """Set the loss per other word, the extreme-value law and the probability."""
    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, float] = {}
        for batch in batches:
            rows = []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                scores = model.score_words(WORD.findall(text.lower()), memory)
                known = scores > 0
                rows.append((label, len(scores), int(known.sum())))
            yield pa.RecordBatch.from_pandas(_frame(rows, ["label", "words", "known"]), preserve_index=False)

    sums = {row["label"]: row for row in examples.where("half = 0").mapInArrow(
        hits, "label int, words long, known long"
    ).groupBy("label").agg(F.sum("words").alias("words"), F.sum("known").alias("known")).collect()}
    rest = [1 - (sums[k]["known"] + 1) / (sums[k]["words"] + 2) for k in (0, 1)]
    other = min(math.log(rest[1] / rest[0]), -1e-3)
    model = SegmentModel(model.odds, other)

    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, float] = {}
        for batch in batches:
            rows = []
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                words = WORD.findall(text.lower())
                segments = maximal_segments(model.score_words(words, memory))
                rows.append((label, len(words), [s for *_, s in segments]))
            yield pa.RecordBatch.from_pandas(_frame(rows, ["label", "words", "segments"]), preserve_index=False)

    # At most `per_class` rows of a few numbers for each class.
    seen = examples.where("half = 1").mapInArrow(
        strengths, "label int, words long, segments array<double>").toPandas()
    clean = seen[(seen.label == 0) & (seen.words > 0)]
    if not len(clean) or not (seen.label == 1).any():
        return model
    # The best segment of a clean text of n words follows exp(-scale * n * exp(-score));
    # its mean gives the scale.
    best = np.array([max(s, default=0.0) for s in clean.segments])
    scale = math.exp(float((best - np.log(clean.words)).mean()) - 0.5772)
    model = SegmentModel(model.odds, other, scale)
    x = np.array([sum(model.surplus(s, n) for s in found) for found, n in zip(seen.segments, seen.words)])
    y = seen.label.to_numpy(float)
    weight = np.where(y == 1, share[1] / max(y.sum(), 1), share[0] / max((1 - y).sum(), 1))
    slope, intercept = _logistic(x, y, weight / weight.mean())
    return SegmentModel(model.odds, other, scale, slope, intercept)


def _frame(rows: list[tuple], names: list[str]):
    import pandas as pd

    return pd.DataFrame(rows, columns=names).astype({"label": "int32"})


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted logistic regression on one input, by Newton steps with a small ridge."""
    inputs = np.stack([x, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ beta, -30, 30)))
        slope = inputs.T @ (weight * (y - p)) - 1e-2 * beta
        curve = (inputs * (weight * p * (1 - p))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(beta[1])


SCORED = "score double, passages array<struct<start:int,end:int,score:double>>"


def score_documents(
    docs: DataFrame, model: SegmentModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and the significant ``passages`` of every document.

    Passages are given by their first word and the one after their last.  A
    null or empty text has none and the lowest score.
    """
    texts = id_and_text(docs, id_col, text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, float] = {}
        for batch in batches:
            scored = [_scored(text.as_py(), model, memory) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([chance for chance, _ in scored], pa.float64()),
                 pa.array([passages for _, passages in scored], PASSAGES)],
                ["doc_id", "score", "passages"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {kind}, {SCORED}").withColumnRenamed("doc_id", id_col)


def drop_toxic(docs: DataFrame, model: SegmentModel, threshold: float = 0.5,
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memory: dict[str, float] = {}
        for batch in batches:
            scores = [_scored(text.as_py() or "", model, memory)[0] for text in batch.column(text_col)]
            yield batch.filter(pa.array([score < threshold for score in scores], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def _scored(text: str, model: SegmentModel, memory: dict[str, float]) -> tuple[float, list[dict]]:
    """A text's probability of being toxic, and its significant passages."""
    words = WORD.findall(text.lower())
    strong = [{"start": start, "end": end, "score": surplus}
              for start, end, s in maximal_segments(model.score_words(words, memory))
              if (surplus := model.surplus(s, len(words))) > 0]
    return model.probability(sum(p["score"] for p in strong)), strong


PASSAGES = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
