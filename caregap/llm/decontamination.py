"""Find benchmark items inside training documents.

An item counts as leaked into a document when the document holds at least 80 %
of the item's distinct five-word shingles.  The search is a containment search
by MinHash: items are partitioned by size, and each size class keeps so many
of an item's smallest shingle hashes that a document holding the required
share must hold one of them.  Documents that hold one are candidates, however
long they are, and are verified on their exact shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from caregap.llm.common import id_and_text, stored


#: Letters of scripts written without spaces between words; each counts as a word.
UNSPACED = (
    "(["
    r"\u0E00-\u0EFF"  # Thai, Lao
    r"\u1000-\u109F"  # Burmese
    r"\u1780-\u17FF"  # Khmer
    r"\u3040-\u30FF"  # Japanese syllables
    r"\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}"  # Chinese characters
    "])"
)


def _words(text: Column) -> Column:
    spaced = F.regexp_replace(F.lower(text), UNSPACED, " $1 ")
    return F.filter(F.split(spaced, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _shingles(words: str, size: int, join) -> Column:
    """Every run of ``size`` words, put together by ``join``; fewer words make one run."""
    runs = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0))),
        lambda i: join(*[F.get(F.col(words), i + k) for k in range(size)]),
    )
    return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<string>") if join is _text
                                                     else F.array().cast("array<long>"))


def _text(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def contained_items(
    docs: DataFrame, items: DataFrame, min_containment: float = 0.8, shingle_words: int = 5,
    id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared``, ``n_item`` and ``containment`` per leak.

    Words are runs of letters and digits in lower case; in scripts without
    spaces, such as Japanese or Thai, every letter is a word.  An item of fewer
    words than a shingle has one shingle, all its words, and is found wherever
    they stand in a row; a text without words is never matched.  Repeated
    documents or items give one row per pair of ids; rows without an id are
    ignored.
    """
    tests = id_and_text(items, item_id_col, item_text_col).where("doc_id IS NOT NULL").select(
        F.col("doc_id").alias("item_id"), _words(F.col("text")).alias("words")
    ).select("item_id", F.size("words").alias("n_words"),
             F.array_distinct(_shingles("words", shingle_words, _text)).alias("grams"),
             F.array_distinct(_shingles("words", shingle_words, F.xxhash64)).alias("hashes"))
    tests = stored(tests.where(F.size("grams") > 0), "benchmark_shingles")

    # Short items are looked up among the documents' runs of as many words.
    short = tests.where(F.col("n_words") < shingle_words).select("n_words").distinct().collect()
    lengths = [shingle_words, *sorted(row["n_words"] for row in short)]

    def runs(join) -> Column:
        return F.concat(*[_shingles("words", n, join) for n in lengths])

    # A size class holds items of up to `top` shingles.  Of n shingles, a
    # document lacks at most n - ceil(share * n), so one more than that many
    # minima cannot all be missing; the class takes the number of its largest.
    top = F.pow(F.lit(2), F.ceil(F.log2(F.size("hashes"))))
    minima = (top - F.ceil(top * min_containment - 1e-9) + 1).cast("int")
    sketches = tests.select(
        "item_id", F.explode(F.slice(F.array_sort("hashes"), F.lit(1), minima)).alias("hash")
    ).distinct()

    texts = id_and_text(docs, id_col, text_col).where("doc_id IS NOT NULL")
    words = texts.select("doc_id", _words(F.col("text")).alias("words"))
    held = words.select("doc_id", F.explode(runs(F.xxhash64)).alias("hash"))
    pairs = stored(held.join(sketches, "hash").select("doc_id", "item_id").distinct(), "leak_candidates")

    grams = tests.select("item_id", F.size("grams").alias("n_item"), "grams")
    wanted = pairs.join(grams, "item_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("item_id", "n_item", "grams")).alias("items"))
    verified = texts.join(wanted, "doc_id").select(
        "doc_id", "items", _words(F.col("text")).alias("words")
    ).select("doc_id", "items", F.array_distinct(runs(_text)).alias("own"))
    return verified.select("doc_id", F.inline(F.transform("items", lambda t: F.struct(
        t["item_id"].alias("item_id"),
        F.size(F.array_intersect(t["grams"], F.col("own"))).alias("n_shared"),
        t["n_item"].alias("n_item"),
    )))).groupBy("doc_id", "item_id").agg(
        F.max("n_shared").alias("n_shared"), F.first("n_item").alias("n_item")
    ).withColumn("containment", F.col("n_shared") / F.col("n_item")).where(
        F.col("containment") >= min_containment - 1e-9)
