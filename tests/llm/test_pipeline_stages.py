"""The corpus pipeline as a whole and stage by stage. Added texts and addresses are made up for the tests."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline

COPY, NO_LETTERS, PERSONAL = 10_000_001, 10_000_002, 10_000_003
ADDRESS = "jo.doe@mail.example.com"


def test_quality_stage_drops_what_the_classifier_rejects(spark, monkeypatch):
    scored = spark.createDataFrame([(1, 1), (2, 0), (3, 1)], "doc_id long, predicted int")
    monkeypatch.setattr(corpus_pipeline.queries, "quality_model", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline, "score_quality", lambda docs, model: docs)
    assert sorted(r.doc_id for r in corpus_pipeline.keep_good_quality(spark, scored, "").collect()) == [1, 3]


def test_pipeline_packs_clean_documents_once_and_without_personal_data(spark, small_dir, tmp_path):
    from tokenizers import Tokenizer

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    good = docs.join(labels.where("quality = 1"), "doc_id", "leftsemi").where("lang = 'en'").orderBy("doc_id").limit(2)
    copied, reworded = good.collect()
    texts = {COPY: copied.text, NO_LETTERS: "12 345 6789", PERSONAL: " ".join(reversed(reworded.text.split())) + f" {ADDRESS}"}
    added = docs.where(F.col("doc_id") == copied.doc_id)
    table = docs
    for doc_id, text in texts.items():
        table = table.unionByName(added.withColumns({"doc_id": F.lit(doc_id).cast("long"), "text": F.lit(text)}))
    table.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids, ends = {}, {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids.get(r.doc_id, b"")) // 4
        ids[r.doc_id] = ids.get(r.doc_id, b"") + bytes(r.ids)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096
    assert COPY not in ids and NO_LETTERS not in ids and {copied.doc_id, PERSONAL} <= set(ids)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain, address = (tokenizer.encode(t, add_special_tokens=False).ids for t in (texts[PERSONAL].removesuffix(ADDRESS), ADDRESS))
    found = np.frombuffer(ids[PERSONAL], "<u4").tolist()
    assert found[:len(plain)] == plain and found[-1] == 1
    assert len(found) > len(plain) + 1 and found[len(plain):-1] != address
