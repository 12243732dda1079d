"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caregap.config import new_run_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def stored(df: DataFrame, purpose: str, batch_rows: int | None = None) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage with files that every executor can read, so a lost
    executor never loses finished work, and gives later joins real sizes.
    ``batch_rows`` is how many rows Python functions get at once meanwhile: few,
    where rows are long, since every task holds a batch several times over.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, purpose)
    before = spark.conf.get(BATCH_ROWS)
    if batch_rows:
        spark.conf.set(BATCH_ROWS, batch_rows)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``doc_id`` and ``text``; a null text is empty."""
    return docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def fold_of(id_col: str | Column, folds: int) -> Column:
    """Fold 0..folds-1 of a row, from the CRC-32 of its id written as text."""
    col = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.pmod(F.crc32(col.cast("string").cast("binary")), F.lit(folds)).cast("int")
