"""Compare every column of each delivered file with the file before it.

The distance between two files is the largest gap between their cumulative
distributions (the two-sample Kolmogorov-Smirnov statistic).  It needs running
sums over all distinct values in order.  No task holds a whole column: values are
cut into ranges, each range is summed by itself, and starts from the sum of the
ranges before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F
from pyspark.sql.types import NumericType

from caregap.config import new_run_folder
from caregap.sources.writers import replace_table

_COLUMN = ["source_file", "column_name"]


def _successive_files(lines: DataFrame) -> DataFrame:
    """Each file but the first to land, with the one before it and both numbers of lines."""
    order = Window.orderBy("landed_at", "source_file")  # one row per file
    return lines.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"), F.count("*").alias("lines")).select(
        "source_file", "lines", F.lag("source_file").over(order).alias("previous_file"),
        F.lag("lines").over(order).alias("previous_lines")).where("previous_lines IS NOT NULL")


def _value_counts(lines: DataFrame) -> DataFrame:
    """Lines per file, column and value; numbers stand in ``number``, all else in ``text``."""
    values = []
    for field in lines.schema:
        if field.name not in ("source_file", "landed_at"):
            numeric = isinstance(field.dataType, NumericType)
            value = F.col(field.name).cast("double" if numeric else "string")
            values.append(F.struct(
                F.lit(field.name).alias("column_name"),
                (value if numeric else F.lit(None).cast("double")).alias("number"),
                (F.lit(None).cast("string") if numeric else value).alias("text")))
    return lines.select("source_file", F.inline(F.array(*values))).groupBy(
        *_COLUMN, "number", "text").agg(F.count("*").alias("lines"))


def delivery_drift(lines: DataFrame, limit: float = 2.5) -> DataFrame:
    """``distance`` of every column of a file from the file before it, and whether it has ``drifted``.

    ``lines`` has ``source_file``, ``landed_at`` and any other columns; files
    follow each other by their first landing.  Nulls count as the smallest
    value.  A column has drifted when its distance exceeds ``limit`` times
    sqrt(1/n + 1/m) for files of n and m lines; at 2.5 that happens about once in
    100,000 times between random halves of one file.
    """
    files = _successive_files(lines)
    counts = _value_counts(lines)
    now = counts.join(files.select("source_file"), "source_file").select(
        *_COLUMN, "number", "text", F.col("lines").alias("now"), F.lit(0).cast("long").alias("before"))
    before = counts.withColumnRenamed("source_file", "previous_file").join(
        files.select("source_file", "previous_file"), "previous_file").select(
        *_COLUMN, "number", "text", F.lit(0).cast("long"), "lines")
    both = now.union(before).groupBy(*_COLUMN, "number", "text").agg(
        F.sum("now").alias("now"), F.sum("before").alias("before"))
    # Written, so that every later step sees the same ranges.
    ranged = replace_table(
        both.repartitionByRange(*_COLUMN, "number", "text").withColumn("part", F.spark_partition_id()),
        new_run_folder(lines.sparkSession, "value_ranges"))

    earlier = Window.partitionBy(*_COLUMN).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(*_COLUMN, "part").agg(F.sum("now").alias("now"), F.sum("before").alias("before")).select(
        *_COLUMN, "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_start") for c in ("now", "before")])
    so_far = Window.partitionBy(*_COLUMN, "part").orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)
    sums = ranged.select(*_COLUMN, "part", *[F.sum(c).over(so_far).alias(c) for c in ("now", "before")])
    gap = F.abs((F.col("now_start") + F.col("now")) / F.col("lines")
                - (F.col("before_start") + F.col("before")) / F.col("previous_lines"))
    allowed = limit * F.sqrt(1 / F.col("lines") + 1 / F.col("previous_lines"))
    return sums.join(starts, [*_COLUMN, "part"]).join(files, "source_file").groupBy(
        *_COLUMN, "previous_file", "lines", "previous_lines").agg(F.max(gap).alias("distance")).select(
        *_COLUMN, "previous_file", "distance", (F.col("distance") > allowed).alias("drifted"))
