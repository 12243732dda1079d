"""Remove passages of several lines, and long lines, that repeat anywhere in a corpus.

Every two neighbouring lines are looked up among all earlier ones, by document
and place.  Repeats that overlap form a run, which goes as a whole if it has
over ``LONG`` words, wherever it starts and ends; so does a single repeated line
of over ``LONG`` words.

Shorter runs go where they hold a whole chunk, such as all of a short text.  A
rolling hash runs over each line's hash and the one before, and a chunk ends
where it is smaller than both its neighbours.  Ends depend on nearby lines only,
so inserted or deleted lines shift nothing further on, and no chunk of a text of
several lines has fewer than two.

Lines are equal if 128 bits of their SHA-256 digests are.  The first copy of a
line always stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from caregap.llm.common import id_and_text, stored

#: A repeated run of more words than this goes wherever its ends lie.
LONG = 50
#: Thai, Lao, Burmese, Khmer, kana and Han: written without spaces, so each character counts as a word.
_UNSPACED = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
_WORD = rf"[^\s{_UNSPACED}]+|[{_UNSPACED}]"


def _words(line: Column) -> Column:
    """The number of words of ``line``."""
    # The second pattern is slow, so only lines that need it are searched by it.
    initials = F.regexp_replace(line, r"\s*+(\S?+)\S*+", "$1")
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(f"[{_UNSPACED}]")
    return F.when(unspaced, F.regexp_count(line, F.lit(_WORD))).otherwise(F.length(initials))


def _chunks(texts: DataFrame) -> DataFrame:
    """``texts`` with ``lines``, and ``chunks``: (first, size) of each chunk, from 0."""
    hashed = texts.select("*", F.split("text", "\n").alias("lines")).select(
        "*", F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes")
    )

    def rolled(before: Column, own: Column) -> Column:
        turned = F.shiftleft(before, 1).bitwiseOR(F.shiftrightunsigned(before, 63))
        return turned.bitwiseXOR(own)

    size = F.size("hashes")
    rolling = hashed.select("*", F.zip_with(
        F.slice(F.concat(F.array(F.lit(0).cast("long")), "hashes"), 1, size), "hashes", rolled
    ).alias("rolling"))
    # A cut after line i (from 0) needs two lines on either side.
    near = F.arrays_zip(
        F.col("rolling").alias("own"),
        F.slice(F.concat(F.array(F.lit(None).cast("long")), "rolling"), 1, size).alias("before"),
        F.concat(F.slice("rolling", 2, size), F.array(F.lit(None).cast("long"))).alias("after"),
    )
    ends = F.filter(
        F.transform(near, lambda at, i: F.when(
            (at["own"] < at["before"]) & (at["own"] < at["after"]) & (i >= 1), i + 1
        )),
        lambda end: end.isNotNull(),
    )
    cut = rolling.select("*", F.filter(ends, lambda end: end <= F.size("hashes") - 2).alias("ends"))
    bounds = F.arrays_zip(
        F.concat(F.array(F.lit(0)), "ends").alias("first"),
        F.concat("ends", F.array(F.size("hashes"))).alias("last"),
    )
    return cut.select(
        *texts.columns, "lines",
        F.transform(bounds, lambda b: F.struct(
            b["first"].alias("first"), (b["last"] - b["first"]).alias("size")
        )).alias("chunks"),
    )


def _places(texts: DataFrame) -> DataFrame:
    """One row per two neighbouring lines, at the second one's ``no``, and per long line (``alone``)."""
    measured = _chunks(texts).select("doc_id", "version", "chunks", F.transform("lines", lambda line: F.struct(
        F.substring(F.unhex(F.sha2(line, 256)), 1, 16).alias("digest"),
        _words(line).alias("words"),
    )).alias("own"))
    # Each line beside the one before it; the first has none.
    beside = measured.select("doc_id", "version", "chunks", F.arrays_zip(
        F.col("own"), F.slice(F.concat(F.array(F.lit(None)), "own"), 1, F.size("own")).alias("before")).alias("pairs"))
    lines = beside.select("doc_id", "version", F.inline(F.flatten(F.transform("chunks", lambda c: F.transform(
        F.slice("pairs", c["first"] + 1, c["size"]), lambda pair, i: F.struct(
            (c["first"] + i).alias("no"), c["first"].alias("chunk"), c["size"].alias("size"),
            pair["own"].alias("own"), pair["before"].alias("before")))))))

    def place(alone: bool, words_before: Column, digest: Column) -> Column:
        return F.struct(F.lit(alone).alias("alone"), words_before.alias("words_before"), digest.alias("digest"))

    return lines.select("doc_id", "version", "no", "chunk", "size", F.col("own.words").alias("words"), F.inline(F.array(
        place(False, F.col("before.words"), F.concat("before.digest", "own.digest")),
        place(True, F.lit(0), F.when(F.col("own.words") > LONG, F.col("own.digest"))),
    ))).where("digest IS NOT NULL")


def drop_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines taken out of ``text_col``.

    All rows and columns stay; ``removed_lines`` (int) is added or replaced.
    A text without repeats, of a single short line, empty or null is left as it
    is.  Where an id repeats, its rows count as copies of one document and lose
    only what a smaller id or an earlier place holds; rows without an id are
    left as they are.
    """
    # Rows that share an id are told apart by their text.
    version = F.xxhash64("text").alias("version")
    texts = id_and_text(docs, id_col, text_col).where(F.col("doc_id").isNotNull())
    places = stored(_places(texts.select("*", version)), "line_places")
    repeated = stored(
        places.groupBy("digest").agg(F.min(F.struct("doc_id", "no")).alias("at"), F.count("*").alias("copies"))
        .where("copies > 1").select("digest", F.col("at.doc_id").alias("first_id"), F.col("at.no").alias("first_no")),
        "repeated_lines",
    )
    # Both joins grow with the corpus on either side, so neither side is ever
    # sent to all executors.
    later = places.join(repeated.hint("merge"), "digest").where(
        (F.col("doc_id") != F.col("first_id")) | (F.col("no") != F.col("first_no"))
    ).drop("digest", "first_id", "first_no").repartition("doc_id", "version").distinct()

    # Repeats at consecutive places overlap by a line and form a run.
    text = ["doc_id", "version", "alone"]
    runs = later.withColumn("run", F.col("no") - F.row_number().over(Window.partitionBy(*text).orderBy("no")))
    run = Window.partitionBy(*text, "run")
    first, last = F.min("no").over(run), F.max("no").over(run)
    words = F.sum("words").over(run) + F.min(F.struct("no", "words_before")).over(run)["words_before"]
    whole_chunk = (F.col("no") > F.col("chunk")) & (first <= F.col("chunk") + 1) & (
        last >= F.col("chunk") + F.col("size") - 1)
    gone = runs.withColumn("goes", (words > LONG) | whole_chunk).where("goes").groupBy("doc_id", "version").agg(
        F.flatten(F.collect_list(F.when(F.col("alone"), F.array("no")).otherwise(F.array(F.col("no") - 1, "no"))))
        .alias("gone"))

    # Names that cannot clash with those of ``docs``.
    wide = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = wide.select("row", "doc_id", version).join(gone.hint("merge"), ["doc_id", "version"], "left").select(
        "row", "gone", F.when(F.col("gone").isNotNull(), F.split(F.col("row")[text_col], "\n")).alias("lines"))
    # ``lines`` stands twice in the function so that it is split once per text.
    kept = joined.select("row", F.size("lines").alias("n"), F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone"), lambda i: F.get("lines", i)).alias("kept"))
    return kept.select(
        *[(F.when(F.col("kept").isNull(), F.col("row")[c]).otherwise(F.array_join("kept", "\n"))
           if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_lines"],
        F.when(F.col("kept").isNull(), 0).otherwise(F.col("n") - F.size("kept")).alias("removed_lines"),
    )
