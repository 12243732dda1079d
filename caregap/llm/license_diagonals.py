"""Find licence notices in texts by diagonal voting.

Every run of two words of a text is hashed and joined to the places where it
stands in the licence templates.  A match votes for a diagonal: the offset
between its place in the text and in the template.  The votes of one notice
fall on one diagonal, or on neighbouring ones where words were added or left
out; those are merged into spans.  Matches compare the words themselves, and a
span counts if its matches cover enough different places of its template.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from caregap.llm.common import id_and_text, stored

#: ASCII characters that separate words: all but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """Wording that shows a licence; ``cover`` is the share of it that must stand there."""

    label: str
    text: str
    cover: float = 1.0


# Short phrases that name a licence, matched word for word.
PHRASES = (
    Template("cc-by", "cc by"),
    Template("gpl", "general public license"),
    Template("reserved", "all rights reserved"),
)

# Opening or granting sentences of common licences, in their published wording.
NOTICES = (
    Template("apache-notice", "licensed under the apache license version 2.0", 0.75),
    Template("gpl-notice", "this work is licensed under the gnu general public license version 3", 0.75),
    Template("mit-notice", "released under the mit license", 0.75),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files the software to deal in the software without "
             "restriction", 0.6),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are "
             "permitted provided that the following conditions are met", 0.6),
    Template("gpl-text", "this program is free software you can redistribute it and or modify it under the terms "
             "of the gnu general public license as published by the free software foundation", 0.6),
    Template("apache-text", "you may not use this file except in compliance with the license you may obtain a "
             "copy of the license at", 0.6),
)

# Words so common that two of them in a row say nothing about a licence.
COMMON = "a and any are as at be by for in is it of on or that the this to with you".split()


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), SEPARATORS), lambda w: w != "")


def _index(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """Every telling pair of neighbouring words of the templates, with its places."""
    listed = spark.createDataFrame([(t.label, t.text, t.cover) for t in templates],
                                   "label string, text string, cover double")
    words = listed.select("label", "cover", words_of(F.col("text")).alias("w"))
    pairs = words.select("label", "cover", F.size("w").alias("length"), F.posexplode(
        F.arrays_zip(F.col("w").alias("first"), F.slice("w", 2, F.size("w")).alias("second"))
    ).alias("place", "pair")).select("label", "cover", "length", "place", "pair.*").where("second IS NOT NULL")
    common = F.col("first").isin(COMMON) & F.col("second").isin(COMMON)
    telling = pairs.where(~common)
    return telling.join(telling.groupBy("label").agg(F.count("*").alias("pairs")), "label")


def license_spans(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES,
    max_shift: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``label``, ``start``, ``end`` (words from 0, exclusive) and ``score``.

    Templates that must stand in full are found at every place on their own
    diagonal; for others, the matches of all diagonals up to ``max_shift`` apart
    count together, each place of the template once.  Texts without words, null
    texts and rows without an id have no spans; rows that repeat an id are
    taken for one text's copies.
    """
    words = id_and_text(docs, id_col, text_col).where("doc_id IS NOT NULL").select(
        "doc_id", words_of(F.col("text")).alias("w"))
    pairs = words.select("doc_id", F.posexplode(
        F.arrays_zip(F.col("w").alias("first"), F.slice("w", 2, F.size("w")).alias("second"))
    ).alias("at", "pair")).select(
        "doc_id", "at", "pair.*", F.xxhash64("pair.first", "pair.second").alias("hash")
    ).where("second IS NOT NULL")
    # A few hundred rows, fixed by the templates.
    index = F.broadcast(_index(docs.sparkSession, templates).withColumn("hash", F.xxhash64("first", "second")))
    votes = stored(pairs.join(index, ["hash", "first", "second"]).groupBy(
        "doc_id", "label", (F.col("at") - F.col("place")).cast("long").alias("diagonal")
    ).agg(
        F.collect_set("place").alias("places"), F.min("at").alias("start"), F.max("at").alias("last"),
        F.first("pairs").alias("pairs"), F.first("cover").alias("cover"), F.first("length").alias("length"),
    ), "license_votes")

    whole = votes.where("cover >= 1 AND size(places) = pairs").select(
        "doc_id", "label", F.col("diagonal").alias("start"),
        (F.col("diagonal") + F.col("length")).alias("end"), F.lit(1.0).alias("score"))
    by_diagonal = Window.partitionBy("doc_id", "label").orderBy("diagonal")
    band = by_diagonal.rangeBetween(0, max_shift)
    covered = F.size(F.array_distinct(F.flatten(F.collect_list("places").over(band))))
    verified = votes.where("cover < 1").select(
        "doc_id", "label", "diagonal", "cover", (covered / F.col("pairs")).alias("score"),
        F.min("start").over(band).alias("start"), (F.max("last").over(band) + 2).alias("end"),
    ).where("score >= cover")
    new = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(by_diagonal) > max_shift, F.lit(True))
    spans = verified.withColumn("new", new.cast("int")).withColumn("span", F.sum("new").over(by_diagonal)).groupBy(
        "doc_id", "label", "span").agg(
        F.min("start").cast("long").alias("start"), F.max("end").cast("long").alias("end"), F.max("score").alias("score"))
    return whole.union(spans.select("doc_id", "label", "start", "end", "score"))
