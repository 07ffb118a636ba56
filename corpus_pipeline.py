"""Prepares a text corpus for training: a chain of stages, each written before the next one reads it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm import queries
from ridewise.llm.boosted_quality import score_quality
from ridewise.llm.linear_language import UNKNOWN, identify_languages
from ridewise.llm.near_duplicates import near_duplicates
from ridewise.llm.pseudonyms import pseudonymise
from ridewise.llm.session import stored, text_column

#: A language below this score is not recognised. The score is the product of two certainties of at least about a half
#: each, so right answers on short texts lie below 0.5; no whole held-out document with a right answer lay below 0.4.
LANGUAGE_SCORE = 0.4


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognised language, such as those without letters."""
    found = identify_languages(docs, queries.language_model(spark, sf_dir))
    return found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LANGUAGE_SCORE)).select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return score_quality(docs, queries.quality_model(spark, sf_dir)).where("predicted = 1").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id.

    Of rows that share that id within a group, one stays.
    """
    found = stored(near_duplicates(docs), "groups")

    def rows_in(keys: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(keys["found_id"]) & (F.xxhash64(text_column(docs)) == keys["text_key"])

    gone = found.where("NOT kept").select(F.col("doc_id").alias("found_id"), "text_key").distinct()
    left = docs.join(gone, rows_in(gone), "leftanti")
    repeated = stored(found.groupBy(F.col("doc_id").alias("found_id"), "text_key").count().where("count > 1"), "repeated")
    if repeated.isEmpty():
        return left
    # Only rows that are there more than once need comparing, so whole texts of the others aren't shuffled.
    once = left.join(repeated, rows_in(repeated), "leftanti")
    return once.unionByName(left.join(repeated, rows_in(repeated), "leftsemi").dropDuplicates(["doc_id", "text"]))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by pseudonyms."""
    hidden = pseudonymise(docs, queries.pseudonym_key(spark))
    return hidden.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return queries.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir`` and return the packed sequences."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
