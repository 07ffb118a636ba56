"""Corpus operators against brute force, round trips and held-out rows. All texts here are made up for the tests."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

import corpus_pipeline
from ridewise.llm import pseudonyms, vector_blocks
from ridewise.llm.bit_sliced_search import top_inner_products
from ridewise.llm.boosted_quality import fit_quality, score_quality
from ridewise.llm.license_scan import scan_licenses
from ridewise.llm.linear_language import fit_languages, identify_languages
from ridewise.llm.near_duplicates import hashes, near_duplicates, packed
from ridewise.llm.packing import cut_documents, pack_pieces
from ridewise.llm.permutation_search import nearest_neighbours
from ridewise.llm.piece_encoding import encode_and_decode
from ridewise.llm.token_files import read_token_files, write_token_files

KEY = b"a key for tests"
WORDS = "river stone cloud amber quiet lantern meadow copper thistle harbor window garden".split()


def sentence(seed: int, n: int) -> str:
    chosen = random.Random(seed)
    return " ".join(chosen.choice(WORDS) + str(chosen.randrange(50)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = sentence(1, 120)
    rows = [(1, base), (2, base), (3, base + " one more"), (4, sentence(2, 80)), (5, None), (6, ""), (7, " \n\t"),
            (8, "Only three words"), (9, "only THREE words"), (None, "without an id"), (4, sentence(2, 80)),
            (10, sentence(3, 9000)), (11, "Ünïcödé 漢字 🙂 <|endoftext|> ▁x")]
    # Extra columns with the names that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit(None).cast("string") for c in ("score", "ids", "length", "node", "lang", "n_replaced", "words")}).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_match_brute_force(spark, empty):
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(base[:i % 20] + [f"new{i}"] + base[i % 20 + 1:])) for i in range(60)]
    rows += [(100 + i, " ".join(base[i:])) for i in range(0, 60, 4)] + [(200, "A b"), (201, "a B"), (202, None), (203, "")]
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[j:j + 5]) for j in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root[i], root[i] == i) for i in sets}
    assert near_duplicates(empty).count() == 0


def test_shingle_sets_are_stored_whole_in_less_than_six_bytes_a_hash():
    random = np.random.default_rng(7)
    for n in (1, 2, 7, 8, 9, 500, 5000):
        found = np.unique(random.integers(0, 2**64, n, np.uint64))
        assert hashes(packed(found)).tolist() == (found >> np.uint64(16)).tolist()
    assert hashes(packed(np.array([0, 2**64 - 1], np.uint64))).tolist() == [0, 2**48 - 1]
    assert len(packed(found)) < 5.2 * len(found)


def test_near_duplicates_of_odd_rows(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    groups = {(r.doc_id, r.component_id) for r in found}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 8), (None, None)} <= groups


def test_pseudonyms_keep_format_and_links(docs, empty):
    text = "Card 4111 1111 1111 1111, mail jo.doe@mail.example.com, +1 (337) 555-7349, 10.20.30.40, 2024-02-29, 4111111111111112"
    new, n = pseudonyms.replacer(KEY)(text)
    assert n == 5 and new.endswith("4111111111111112")
    card = re.search(r"Card (\d{4} \d{4} \d{4} \d{4}),", new).group(1).replace(" ", "")
    assert card != "4111111111111111" and pseudonyms.luhn_digit(card[:-1]) == card[-1]
    assert pseudonyms.replacer(KEY)("4111111111111111") == (card, 1)
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}, \d+\.\d+\.\d+\.\d+, \d{4}-\d\d-\d\d, ", new)
    assert pseudonyms.replacer(KEY)("01.02.2024 13/25/2024 999.1.1.1")[1] == 1
    assert sorted(pseudonyms.permute(i, 1000, KEY, "x") for i in range(1000)) == list(range(1000))
    done = pseudonyms.pseudonymise(docs, KEY)
    assert done.count() == docs.count() and set(done.columns) == set(docs.columns)
    assert pseudonyms.pseudonymise(empty, KEY).count() == 0


@pytest.mark.parametrize("value", [
    "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111111", "3782 822463 10005", "AT61 1904 3002 3457 3201",
    "BE68 5390 0754 7034", "+1 337 555 7349", "+13375557349", "337-555-7349", "+49 30 1234 5678", "10.20.30.40", "2024-02-29"])
def test_pseudonyms_do_not_depend_on_numbers_nearby(value):
    # Made-up values, each with made-up numbers and words next to it.
    replace = pseudonyms.replacer(KEY)
    new, n = replace(value)
    assert n == 1 and new != value
    for before in ("", "2 ", "12 ", "123 ", "2025 ", "12/25 "):
        for after in ("", " 12/25", " 123", " 1234", " 12", " EUR", " 7 of 9", " 2024"):
            text, n = replace(before + value + after)
            if value.startswith("+49"):  # lengths vary there, so what follows may belong to the number
                assert n == 1 and text.startswith(before + new)
            else:
                assert (text, n) == (before + new + after, 1)


def test_pseudonyms_of_values_side_by_side():
    # Made-up values.
    replace = pseudonyms.replacer(KEY)
    values = ["4111 1111 1111 1111", "+1 337 555 7349", "5500 0000 0000 0004", "337-555-7349", "AT61 1904 3002 3457 3201",
              "2024-02-29", "10.20.30.40"]
    for a in values:
        for b in values:
            assert replace(f"{a} {b}") == (f"{replace(a)[0]} {replace(b)[0]}", 2)


def test_token_files_and_packing(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    write_token_files(docs, f"{tmp_path}/tokens", path, end_id=0)
    read = read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    expected = sorted((r.doc_id or -1, plain.encode(r.text or "", add_special_tokens=False).ids + [0]) for r in docs.collect())
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist()) for r in read) == expected
    assert [r.start for r in read] == [0, *np.cumsum([r.n_tokens for r in read])[:-1].tolist()]
    write_token_files(empty, f"{tmp_path}/none", path, end_id=0)
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0

    packed = pack_pieces(cut_documents(docs, tokenizer("word_bpe_49k.json"), 1, 512), 512).collect()
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    encoded = [(r.doc_id or -1, plain.encode(r.text or "", add_special_tokens=False).ids + [1]) for r in docs.collect()]
    assert sorted((r.doc_id or -1, r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()) for r in packed) == sorted(
        (doc, at // 512, at, len(ids[at:at + 512]), ids[at:at + 512]) for doc, ids in encoded for at in range(0, len(ids), 512))
    assert pack_pieces(cut_documents(empty, tokenizer("word_bpe_49k.json"), 1, 512), 512).count() == 0
    sequences = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_words_equal_the_library(name):
    from tokenizers import Tokenizer

    from ridewise.llm.encoding import WordCachingEncoder

    chosen, library, cached = random.Random(4), Tokenizer.from_file(tokenizer(name)), WordCachingEncoder(tokenizer(name))
    parts = [*"ab é́\u0308İ漢🙂12 \n\t\u00a0\u0085", " ", " ", " ~ ", "~", "'s", " ~~", "<|endoftext|>", " <|endoftext|> ", "the"]
    texts = ["".join(chosen.choices(parts, k=chosen.randrange(40))) for _ in range(5000)]
    assert [np.frombuffer(i, "<u4").tolist() for i in cached.encode(texts)] == [
        e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_piece_encoding_equals_the_library(docs):
    from sentencepiece import SentencePieceProcessor

    path = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    expected = sorted((r.doc_id or -1, ids, model.decode(ids)) for r in docs.collect()
                      for ids in [model.encode(r.text or "", add_bos=True, add_eos=True)])
    found = encode_and_decode(docs, path).collect()
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found) == expected


def test_vector_searches_match_brute_force(spark):
    vectors = np.random.default_rng(5).normal(size=(300, 8)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (500, [1.0, None] * 4), (600, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    for search, values, every, k in ((top_inner_products, np.floor(vectors * 256), 50, 5), (nearest_neighbours, vectors, 20, 20)):
        expected = {}
        for q in range(0, 300, every):
            scores = values @ values[q]
            expected[q] = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:k]
        found = {}
        for r in search(table).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append(r.vec_id)
        assert found == expected
        assert search(table.where("false")).count() == 0


def test_neighbours_in_large_blocks(spark, monkeypatch):
    chosen = np.random.default_rng(7)
    vectors = chosen.normal(size=(20_000, 32)).round(3)
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + chosen.normal(size=vectors[1::6].shape).round(1) / 10
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(20_000), "embedding": vectors.tolist()}))
    found = {}
    rows = nearest_neighbours(table, every=401).orderBy("query_id", "rank").collect()
    for r in rows:
        found.setdefault(r.query_id, []).append(r.vec_id)
    recalls = []
    for q in range(0, 20_000, 401):
        scores = (vectors * vectors[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(20_000), -scores)) if i != q][:20]
        recalls.append(len(set(best) & set(found[q])) / 20)
        if q % 3 == 0:  # one of many copies: those with the smallest ids come first
            assert found[q] == best
    assert np.mean(recalls) >= 0.9
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 1000)
    assert nearest_neighbours(table, every=401).orderBy("query_id", "rank").collect() == rows


def test_license_scan(spark, docs, empty):
    notice = "Permission is hereby granted, free of charge, to any one person obtaining a copy of this software"
    rows = [(1, "x CC-BY y cc by. General Public License"), (2, notice), (3, "general public notice"), (4, None), (1, "all rights reserved")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    values = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found)
    assert values == [(1, 3, 1, 0, 0, "reserved", "reserved"), (1, 9, 3, 1, 6, "cc-by,gpl", "cc-by,gpl"),
                      (2, 17, 0, None, None, "", "mit"), (3, 3, 0, None, None, "", ""), (4, 0, 0, None, None, "", "")]
    assert scan_licenses(docs).count() == docs.count() and scan_licenses(empty).count() == 0


def test_classifiers_on_held_out_rows(spark, small_dir, docs, empty):
    table = spark.read.parquet(f"{small_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_languages(table, ~held_out)
    tested = identify_languages(table.where(held_out & F.col("lang").isNotNull()), model)
    assert tested.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9
    odd = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, model).collect()}
    assert odd[5] == odd[6] == odd[7] == ("und", 0.0) and identify_languages(empty, fit_languages(empty, F.lit(True))).count() == 0

    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    trees = fit_quality(table, labels, ~held_out)
    tested = score_quality(table.where(held_out), trees).join(labels, "doc_id")
    assert tested.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.85
    assert score_quality(docs, trees).where("score between 0 and 1").count() == docs.count()
    assert score_quality(docs, fit_quality(empty, labels, F.lit(True))).where("score = 0.5").count() == docs.count()


def test_pipeline_keeps_languages_placed_with_fair_certainty(spark, monkeypatch):
    scored = spark.createDataFrame([(1, "en", 0.7 * 0.7), (2, "en", 0.9), (3, "und", 0.0), (4, "en", 0.5 * 0.6)],
                                   "doc_id long, lang_pred string, score double")
    monkeypatch.setattr(corpus_pipeline.queries, "language_model", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "identify_languages", lambda docs, model: docs)
    kept = corpus_pipeline.keep_known_languages(spark, scored, "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_pipeline_keeps_one_row_of_each_group(spark, docs):
    rows = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert rows.columns == docs.columns
    kept = sorted((r.doc_id or -1, (r.text or "")[:20]) for r in rows.collect())
    assert [i for i, _ in kept] == [-1, 1, 4, 5, 6, 7, 8, 10, 11]
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_near_copies(spark, docs.where("doc_id > 4"), "").collect()) == [5, 6, 7, 8, 10, 11]
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs.where("false"), "").count() == 0


def test_each_block_of_a_search_is_a_task_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 100)
    rows = spark.range(1000).selectExpr("id", "array(double(id)) AS vector")

    def task_number(ids, vectors, query_ids, queries):
        return np.zeros(1, int), ids[:1], np.array([TaskContext.get().partitionId()])

    tasks = [r.score for r in vector_blocks.search_blocks(rows, 1000, 20, "long", task_number).collect()]
    assert sorted(tasks) == list(range(10))
