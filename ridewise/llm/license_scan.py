"""Finding licence phrases and notices in texts by diagonal voting.

Every pair of neighbouring words of a document is joined with the places where the
templates have that pair. The offset between the two places names a diagonal; a
template copied word for word puts all its votes on one. Inserted or dropped words
shift the rest to a neighbouring diagonal, so neighbours merge before the span is
verified. All steps are DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Phrases that must stand word for word, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Openings of common licence notices, found with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0 you may not use this file except in compliance with the license": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under a creative commons attribution": "creative-commons",
}
#: Share of a notice's word pairs that a span must hold, and most words it may have per word of the notice.
COVERED, STRETCH = 0.75, 1.5
#: Diagonals at most this far apart belong to one copy of a notice.
NEIGHBOURS = 3

NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and anything beyond ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER), NO_WORD), "")


def joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licence labels of every row of ``docs`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of ``phrases``), first_word and last_word
    (their smallest and largest start, null without one), base_labels, labels (with
    those of ``notices``) and score: 1 with a phrase, else how much of a notice is
    there. Phrases and notices have two words at least. Null texts count as empty;
    texts without a find have empty labels and score 0. Repeated rows and missing
    ids are kept; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = [(text, label, exact, len(words) - 1, i, *words[i:i + 2])
            for table, exact in ((phrases, True), (notices, False))
            for text, label in table.items() for words in [text.split()] for i in range(len(words) - 1)]
    templates = spark.createDataFrame(
        rows, "template string, label string, exact boolean, pairs int, place int, first string, second string"
    ).withColumn("pair", F.xxhash64("first", "second")).drop("first", "second")

    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"),
                        words_of(text).alias("words"))
    pairs = F.transform("words", lambda w, i: F.xxhash64(w, F.get(F.col("words"), i + 1)))
    votes = (
        texts.select("doc_id", "text_key", F.posexplode(pairs).alias("word", "pair"))
        .join(F.broadcast(templates), "pair")  # a fixed list of phrases
        .groupBy("doc_id", "text_key", "template", "label", "exact", "pairs", (F.col("word") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
        .where((F.size("places") == F.col("pairs")) | (~F.col("exact") & (F.size("places") > 1)))
    )
    along = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -10**9).over(along) > NEIGHBOURS)
    spans = (
        votes.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(along))
        .groupBy("doc_id", "text_key", "template", "label", "exact", "pairs", "copy")
        .agg(F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
             F.max(F.col("diagonal") + F.array_max("places") + 1).alias("end"),
             F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("covered"))
        .withColumn("share", F.col("covered") / F.col("pairs"))
        .where((F.col("share") >= COVERED) & (F.col("end") - F.col("start") < STRETCH * (F.col("pairs") + 1)))
    )
    base = lambda c: F.when(F.col("exact"), F.col(c))
    found = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("text_key").alias("found_key")).agg(
        F.count_if("exact").alias("n_base"), F.min(base("start")).cast("long").alias("first_word"),
        F.max(base("start")).cast("long").alias("last_word"), F.collect_set(base("label")).alias("base_labels"),
        F.collect_set("label").alias("labels"), F.max("share").alias("score"))
    none = F.array().cast("array<string>")
    return (
        texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"))
        .join(found, F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_key") == F.col("found_key")), "left")
        .select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
                joined(F.coalesce("base_labels", none)).alias("base_labels"),
                joined(F.coalesce("labels", none)).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
    )
