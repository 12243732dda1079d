"""Expected providers per rural ZIP, learned from the years before.

One ZIP's count jumps from year to year.  A steadier guess leans on what the
ZIP had over all earlier years and on what ZIPs of its state have.  How much to
lean on each is fitted over all ZIPs and all earlier years by least squares, from
sums that Spark gathers in one pass.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window, functions as F

def rural_provider_counts(utilization: DataFrame, ruca: DataFrame) -> tuple[DataFrame, list[int]]:
    """Per rural ZIP its ``state`` and a column of distinct providers for each data year; and the years.

    The years are those of any line, in order.  A year without lines of a ZIP counts 0.
    """
    years = [r["year"] for r in utilization.select("year").distinct().where("year IS NOT NULL").collect()]
    counts = utilization.groupBy("zip_code", "year").agg(F.count_distinct("npi").alias("providers"))
    zips = ruca.where("classification = 'Rural' AND zip_code IS NOT NULL").groupBy("zip_code").agg(
        F.min("state").alias("state"))
    if not years:
        return zips, []
    years = list(range(min(years), max(years) + 1))
    by_year = counts.groupBy("zip_code").pivot("year", years).agg(F.first("providers"))
    return zips.join(by_year, "zip_code", "left").fillna(0, [str(y) for y in years]), years


def _evidence(years: list[int]) -> list[Column]:
    """What the counts of ``years`` say about the year after them."""
    counts = [F.col(str(y)).cast("double") for y in years]
    mean = sum(counts[1:], counts[0]) / len(counts)
    return [counts[-1], mean, F.avg(mean).over(Window.partitionBy("state")), F.lit(1.0)]


def _weights(counts: DataFrame, years: list[int]) -> np.ndarray:
    """Weights of the evidence, fitted on every one of ``years`` that has a year before it."""
    n = 4
    moments, targets = np.zeros((n, n)), np.zeros(n)
    for at in range(1, len(years)):
        rows = counts.select(*[e.alias(f"x{i}") for i, e in enumerate(_evidence(years[:at]))],
                             F.col(str(years[at])).cast("double").alias("y"))
        sums = rows.agg(*[F.sum(F.col(f"x{i}") * F.col(c)) for i in range(n)
                          for c in (*[f"x{j}" for j in range(n)], "y")]).first()
        if sums[0] is not None:
            table = np.array(sums, float).reshape(n, n + 1)
            moments, targets = moments + table[:, :n], targets + table[:, n]
    if not moments.any():
        return np.array([0.0, 1.0, 0.0, 0.0])  # nothing to fit: the ZIP's own mean
    # A slight pull towards the ZIP's own mean settles evidence that says the same.
    pull = 1e-6 * np.trace(moments) / n
    return np.linalg.solve(moments + pull * np.eye(n), targets + pull * np.array([0.0, 1.0, 0.0, 0.0]))


def predict_access_gaps(
    counts: DataFrame, years: list[int], limit: int = 5
) -> DataFrame:
    """Two rows per rural ZIP: the last known year, as a test, and the year after it.

    ``counts`` and ``years`` come from ``rural_provider_counts``.  A prediction uses
    only years before its own; ``year_before`` is the count that a mere repetition
    would predict.  Fewer than ``limit`` expected providers, the bound of the
    ZIP mart's high priority, make an access gap.
    Without an earlier year, none are expected; without any line there are no rows.
    """
    parts = []
    for year in ([years[-1], years[-1] + 1] if years else []):
        before = [y for y in years if y < year]
        if before:
            expected = sum(float(w) * e for w, e in zip(_weights(counts, before), _evidence(before)))
            last = F.col(str(before[-1]))
        else:
            expected, last = F.lit(0.0), F.lit(0)
        actual = F.col(str(year)) if year in years else F.lit(None)
        parts.append(counts.select(
            "zip_code", F.lit(year).alias("year"), actual.cast("long").alias("actual_providers"),
            F.greatest(expected, F.lit(0.0)).alias("predicted_providers"), last.cast("long").alias("year_before")))
    if not parts:
        return counts.limit(0).selectExpr(
            "zip_code", "0 AS year", "0L AS actual_providers", "0D AS predicted_providers", "0L AS year_before",
            "false AS access_gap")
    return parts[0].union(parts[1]).withColumn("access_gap", F.col("predicted_providers") < limit)


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """The mean squared error of the test rows, beside that of repeating the year before."""
    def error(guess: str) -> Column:
        return F.avg(F.pow(F.col(guess) - F.col("actual_providers"), 2))

    return predicted.where("actual_providers IS NOT NULL").agg(
        F.count("*").alias("zip_codes"), error("predicted_providers").alias("predicted_error"),
        error("year_before").alias("repeated_error"))
