"""The corpus operators with their production settings, over a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.llm.bit_sliced_search import top_inner_products
from ridewise.llm.boosted_quality import BoostedTrees, fit_quality, score_quality
from ridewise.llm.fill_in_middle import fill_in_middle, original_text
from ridewise.llm.fragment_encoding import encode_in_fragments
from ridewise.llm.license_scan import scan_licenses
from ridewise.llm.linear_language import LanguageModel, fit_languages, identify_languages
from ridewise.llm.near_duplicates import near_duplicates
from ridewise.llm.packing import cut_documents, pack_pieces
from ridewise.llm.permutation_search import nearest_neighbours
from ridewise.llm.piece_encoding import encode_and_decode
from ridewise.llm.pseudonyms import pseudonymise
from ridewise.llm.session import bucket_of_id
from ridewise.llm.token_files import read_token_files, write_token_files
from ridewise.sources.tables import new_work_dir

SEQUENCE_TOKENS = 4096


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret of setting ``spark.ridewise.pseudonymKey``; without one, a fresh key whose links hold for one run."""
    return spark.conf.get("spark.ridewise.pseudonymKey", secrets.token_hex(16)).encode()


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and read every document's place and checksum back."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(table(spark, tables_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest quantised inner products of every fiftieth vector, exactly."""
    return top_inner_products(table(spark, tables_dir, "embeddings"))


def private_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonymise(table(spark, tables_dir, "documents"), pseudonym_key(spark)).select("doc_id", "text", "n_replaced")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its ids."""
    # Packing needs lengths only, so the ids themselves are not shuffled.
    pieces = cut(table(spark, tables_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def cut(docs: DataFrame) -> DataFrame:
    return cut_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=SEQUENCE_TOKENS)


def pack_documents(docs: DataFrame) -> DataFrame:
    return pack_pieces(cut(docs), SEQUENCE_TOKENS)


def language_model(spark: SparkSession, tables_dir: str) -> LanguageModel:
    """Fitted on four fifths of the documents that name their language."""
    return fit_languages(table(spark, tables_dir, "documents"), bucket_of_id("doc_id", 5) != 0)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    found = identify_languages(table(spark, tables_dir, "documents"), language_model(spark, tables_dir))
    held_out = F.coalesce(bucket_of_id("doc_id", 5) == 0, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's piece ids and of the text decoded from them."""
    return id_checksums(encode_and_decode(table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model")))


def id_checksums(encoded: DataFrame) -> DataFrame:
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(table(spark, tables_dir, "documents"))


def quality_model(spark: SparkSession, tables_dir: str) -> BoostedTrees:
    """Fitted on two thirds of the labelled documents."""
    return fit_quality(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"),
                       bucket_of_id("doc_id", 3) != 1)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document."""
    scored = score_quality(table(spark, tables_dir, "documents"), quality_model(spark, tables_dir))
    held_out = F.coalesce(bucket_of_id("doc_id", 3) == 1, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, through the pivot index."""
    return nearest_neighbours(table(spark, tables_dir, "embeddings"))


def word_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Checksums of every document's word-vocabulary ids and of the text decoded from them."""
    return id_checksums(encode_in_fragments(table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json")))


def middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill-in-the-middle samples of all documents, as checksums of the samples and of the texts rebuilt from them."""
    samples = fill_in_middle(table(spark, tables_dir, "documents"))
    return samples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                          F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))
