"""One runnable job per corpus operator: ``job(spark, data_dir)``.

A job reads the Parquet tables of ``data_dir``, runs its operator over whole
tables and whole texts, and returns ids with digests of what was found.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from caregap.llm import (
    decontamination, forest_search, language_mixture, license_diagonals, line_chunks, merkle_manifest,
    near_duplicates, packing, repeated_passages, secret_ledger, token_alignment, toxic_segments,
    url_reputation,
)
from caregap.llm.common import fold_of, read_table, stored


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, scanned once per distinct text."""
    found = secret_ledger.scan_versions(read_table(spark, data_dir, "documents"), path_col="doc_id")
    base = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
        )

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed("secrets").alias("spans"),
    )


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with the share of it found."""
    return decontamination.contained_items(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, placed in sequences of at most 4,096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file())


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without later copies of repeated line chunks."""
    return line_chunks.drop_repeated_chunks(read_table(spark, data_dir, "documents")).select(
        "doc_id", "removed_lines", "text")


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's proof in a manifest by language, tried on texts that were changed for the trial.

    A third of the documents are read back with their capitals in lower case;
    their proofs fail, unless the text had none.
    """
    docs = read_table(spark, data_dir, "documents")
    others = ("doc_id", "source", "lang", "n_chars")
    changed = F.translate("text", ascii_uppercase, ascii_lowercase)
    leaf = merkle_manifest.leaf_digest(*others, "text")
    rows = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(
        fold_of("doc_id", 3) == 0, merkle_manifest.leaf_digest(*others, changed)).alias("changed_leaf"))
    manifest = merkle_manifest.build_manifest(rows, group="lang", order="doc_id", leaf="leaf")
    root = F.lit(manifest.root()).cast("string")
    siblings = F.flatten(F.transform("proof", lambda step: step["siblings"]))
    return merkle_manifest.extract_proofs(manifest).select(
        "row.doc_id", "leaf", "subroot", root.alias("root"),
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        merkle_manifest.fold_proof(F.coalesce("row.changed_leaf", "leaf"), "proof").alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its links are."""
    aligned = stored(token_alignment.align_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
        tokenizer_file("piece_bpe_32k.model"),
    ).select("doc_id", "n_a", "n_b", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias(
        "groups_sha256"), "links_a", "links_b"), "aligned_tokens", batch_rows=500)
    links = F.size("links_a").cast("long")
    return stored(token_alignment.score_links(aligned, token_alignment.translation_table(aligned)).select(
        "doc_id", "n_a", "n_b", links.alias("n_groups"), links.alias("n_links"), "n_best", "count_sum",
        "groups_sha256"), "scored_links", batch_rows=500)


def url_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path, the rule that fits it, and whether it is allowed or blocked."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_reputation.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "reputation")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates by two-word shingles, and which one stays."""
    groups = near_duplicates.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), percent=80, shingle_words=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learned from the labels of four folds of five."""
    docs, labels = (read_table(spark, data_dir, t) for t in ("documents", "labels"))
    model = toxic_segments.fit(docs, labels.where(fold_of("doc_id", 5) != 0))
    return toxic_segments.score_documents(docs, model).select(
        "doc_id", (fold_of("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's main language, learned from two folds of three."""
    docs = read_table(spark, data_dir, "documents")
    model = language_mixture.fit(docs.where(fold_of("doc_id", 3) != 1))
    return language_mixture.identify(docs, model).select(
        "doc_id", (fold_of("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score",
        F.array_join(F.transform("languages", lambda s: s["lang"]), ",").alias("languages"))


def license_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    docs = read_table(spark, data_dir, "documents")
    base = F.col("label").isin([t.label for t in license_diagonals.PHRASES])
    found = license_diagonals.license_spans(docs).groupBy("doc_id").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("score").alias("score"))
    text = F.coalesce("text", F.lit(""))
    words = docs.select("doc_id", F.size(license_diagonals.words_of(text)).cast("long").alias("n_words"))
    return words.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        "first_word", "last_word",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"))


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return forest_search.nearest_neighbours(
        read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without passages of 50 bytes that an earlier one holds."""
    return repeated_passages.drop_repeated_passages(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
