"""Turn a raw corpus into packed training sequences.

``STAGES`` lists the stages in order.  Each takes (spark, docs, data folder),
works on every document that the one before it kept, and all but the last
return the columns of the documents table.  ``run`` applies them to the
``documents`` table of a data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from caregap.llm import decontamination, line_chunks, near_duplicates, packing, toxic_segments
from caregap.llm.common import fold_of, read_table, stored
from caregap.llm.jobs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents judged toxic by a model of four folds of five of the labels."""
    labels = read_table(spark, data_dir, "labels").where(fold_of("doc_id", 5) != 0)
    return toxic_segments.drop_toxic(docs, toxic_segments.fit(docs, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out later copies of line chunks; a document with nothing left goes."""
    cut = line_chunks.drop_repeated_chunks(docs).where("removed_lines = 0 OR text <> ''")
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates.near_duplicate_groups(docs, percent=80, shingle_words=5)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(stored(copies, "near_copies"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that hold a benchmark item."""
    leaks = decontamination.contained_items(docs, read_table(spark, data_dir, "benchmark"))
    leaked = stored(leaks.select("doc_id").distinct(), "leaked_documents")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and place it in sequences of at most 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents; each result is stored before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
