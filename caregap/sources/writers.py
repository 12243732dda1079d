"""Sinks: replace a warehouse table, export an ordered report as one CSV file."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


OPEN_FOLDERS = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def folders_kept_open(spark: SparkSession, most: int = 16) -> Iterator[None]:
    """Writes into folders keep up to ``most`` files open in a task.

    Otherwise Spark sorts all rows by folder first, which spills every large
    task's rows to disk.  Only rows of further folders are still sorted.  A
    session's own setting stays.
    """
    before = spark.conf.get(OPEN_FOLDERS, "0")
    if before != "0":
        yield
        return
    spark.conf.set(OPEN_FOLDERS, most)
    try:
        yield
    finally:
        spark.conf.set(OPEN_FOLDERS, before)


def replace_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as the Parquet table at ``path``, replacing the previous one,
    and return the written table read back (columns in their original order).

    ``partition_by`` lays the table out in folders by those columns, so
    readers filtering on them skip the other folders.

    Reading the written files back cuts the lineage, so later layers start
    from stored data rather than recomputing (and a lost executor only costs
    the tasks of the current layer).
    """
    # Static, whatever the session says: partitions without new rows go as well.
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        with folders_kept_open(df.sparkSession):
            writer.partitionBy(*partition_by).parquet(path)
    else:
        writer.parquet(path)
    if partition_by and not _has_files(df.sparkSession, path):
        # Without rows there are no folders: one empty file tells other readers the columns.
        df.limit(0).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _has_files(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return False
    return True


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write an ordered report as one comma-separated file with a header row.

    ``df`` must already be sorted: its rows are numbered in that order and sorted
    by number in the one partition that is written.  Reports exported this way
    are bounded (a top-k or one row per state or county).  Texts keep spaces at
    their ends.  Returns the rows as written, read back from the file.
    """
    (
        df.withColumn("_place", F.monotonically_increasing_id()).repartition(1)
        .sortWithinPartitions("_place").drop("_place").write.mode("overwrite")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("header", True).option("escape", '"').option("nullValue", "")
        .csv(path)
    )
    spark: SparkSession = df.sparkSession
    return (
        spark.read.schema(df.schema).option("header", True).option("escape", '"')
        .option("nullValue", "\u0000").csv(path)
    )
