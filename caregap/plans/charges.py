"""Typical and extreme charges per procedure, from small summaries that add up.

A summary is a KLL quantile sketch: it takes a few kilobytes however many lines it stands
for, and the summaries of several years merge into one as accurate as a summary
of all their lines.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, functions as F

SHARES = (0.25, 0.5, 0.75, 0.9)


def summarize_charges(current_lines: DataFrame, size: int = 1000) -> DataFrame:
    """One charge summary and the number of lines per procedure and year.

    With ``size`` 1000 a quantile is off by less than half a percent of the
    lines in 99 of 100 cases, and practically never by a whole percent.
    """
    return current_lines.groupBy("hcpcs_code", "year").agg(
        F.count("*").alias("lines"), F.kll_sketch_agg_double("submitted_charge", F.lit(size)).alias("summary"))


def span_of_years(summaries: DataFrame, years: Collection[int] | None = None) -> DataFrame:
    """The summaries of ``years``, or of all years, merged into one per procedure, with year 0."""
    chosen = summaries if years is None else summaries.where(F.col("year").isin(list(years)))
    return chosen.groupBy("hcpcs_code").agg(
        F.sum("lines").alias("lines"), F.kll_merge_agg_double("summary").alias("summary")
    ).select("hcpcs_code", F.lit(0).alias("year"), "lines", "summary")


def charge_quantiles(summaries: DataFrame) -> DataFrame:
    """The charges below which 25, 50, 75 and 90 percent of each summary's lines lie; null without charges."""
    def quantile(share: float) -> Column:
        known = F.kll_sketch_get_n_double("summary") > 0
        return F.when(known, F.kll_sketch_get_quantile_double("summary", F.lit(share))).alias(
            f"charge_p{round(100 * share)}")

    return summaries.select("hcpcs_code", "year", "lines", *map(quantile, SHARES))
