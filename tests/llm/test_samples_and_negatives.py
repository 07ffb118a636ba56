"""Fragment encoding, fill-in-the-middle samples and hard negatives against plain versions. All texts here are made up for the tests."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewise.llm import fill_in_middle as fim
from ridewise.llm import hard_negatives as mining
from ridewise.llm.fragment_encoding import FragmentEncoder, encode_in_fragments

ODD_PARTS = [*"abcdeé É́̈ß漢字ﬁİΣς🙂12٣½  \u0085\x1c\x0b\n\t#%&-–—_​ͅﬃǅ", "'s", "'ll", "the", "ing", "</w>", "<|", "Ġ",
             "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<P>", "<S", "M>"]


def odd_texts(seed: int, count: int, longest: int = 40) -> list[str]:
    chosen = random.Random(seed)
    return ["".join(chosen.choices(ODD_PARTS, k=chosen.randrange(longest))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    words = random.Random(3).choices("river stone cloud amber quiet lantern".split(), k=30_000)
    rows = [*enumerate(odd_texts(1, 150)), (200, None), (201, ""), (202, " \n"), (203, " ".join(words)), (None, "no id"),
            (204, "twice"), (204, "twice"), (205, "x" * 40_000), (206, " ".join(words[:9000]) + "\t")]
    # Extra columns with the names that operators add.
    return spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {c: F.lit(None).cast("string") for c in ("ids", "decoded", "n", "form", "output", "draws")}).cache()


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_fragments_equal_the_library(docs, tokenizer_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    expected = sorted((r.doc_id or -1, ids, library.decode(ids, skip_special_tokens=False)) for r in docs.collect()
                      for ids in [library.encode(r.text or "", add_special_tokens=False).ids])
    found = encode_in_fragments(docs, tokenizer_path).collect()
    assert sorted((r.doc_id or -1, np.frombuffer(r.ids, "<u4").tolist(), r.decoded) for r in found) == expected
    assert encode_in_fragments(docs.where("false"), tokenizer_path).count() == 0


def test_forced_boundaries_cut_words(tokenizer_path):
    encoder = FragmentEncoder(tokenizer_path)
    encoder.encode(["meadow q¿q"])
    assert {"meadow ", "q "} <= set(encoder._fragments)
    assert not encoder.joined[ord("q"), ord("Â")] and encoder.joined[ord("e"), ord("a")]


def plain_sample(doc_id, text: str):
    """One sample by the plain definition: tokens in a list, cuts by joining them."""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or h[2] % 100 >= 50 or re.search("<[PSM]>", text):
        return doc_id, len(units), "plain", None, None, text
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return doc_id, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_samples_equal_the_plain_definition(docs):
    rows = docs.collect()
    found = fim.fill_in_middle(docs).withColumn("restored", fim.original_text("output", "form")).collect()
    order = lambda r: (r[0] is None, r[0])
    assert sorted((tuple(r)[:6] for r in found), key=order) == sorted((plain_sample(r.doc_id, r.text or "") for r in rows), key=order)
    assert sorted((r.restored for r in found)) == sorted(r.text or "" for r in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs.where("false")).count() == 0


def test_units_are_counted_across_chunks():
    counter = fim.UnitCounter()
    for seed in range(40):
        chosen = random.Random(seed)
        text = "".join(chosen.choice(["word", "é", " ", "\n", "a" * chosen.randrange(1, 400), " " * 300]) for _ in range(300))
        data = text.encode()
        ends = fim.chunk_ends(data)
        assert ends[-1] == len(data) and max(np.diff([0, *ends])) <= fim.LONGEST
        counted = counter.count(data)
        places = [m.end() for m in re.finditer(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", data)]
        assert [counted.end_of(i) for i in range(counted.units + 1)] == [0, *places]
    shared = random.Random(1).randbytes(20_000)
    chunks = [{data[a:b] for a, b in zip([0, *ends], ends)} for data in (b"one" + shared, b"another start" + shared)
              for ends in [fim.chunk_ends(data)]]
    assert len(chunks[0] & chunks[1]) >= len(chunks[0]) - 3


def plain_negatives(rows, every):
    out = []
    for anchor, label, weights in rows:
        if anchor % every:
            continue
        scored = sorted((-int(weights @ v), i, other) for i, other, v in rows if i != anchor)
        for positive_score, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
            fitting = [(i, -s) for s, i, other in scored
                       if other != label and 30 * positive_score <= -100 * s <= 90 * positive_score][:10]
            out += [(anchor, positive, rank, i, positive_score, s) for rank, (i, s) in enumerate(fitting, 1)]
    return sorted(out)


def test_hard_negatives_match_brute_force(spark, monkeypatch):
    chosen = np.random.default_rng(11)
    vectors = chosen.normal(size=(900, 6)).round(2)
    vectors[::3] = vectors[0]  # a third of the rows are copies of one vector
    labels = chosen.integers(0, 4, 900)
    labels[chosen.random(900) < 0.4] = 1
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(labels, vectors))]
    odd = [(1000, None, [1.0] * 6), (1100, 1, None), (1200, 1, [1.0, None] * 3), (1300, 2, [float("inf")] * 6), (1400, 1, []),
           (None, 1, [1.0] * 6), (1500, 1, [1.0]), rows[30], rows[60]]
    table = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumns(
        {c: F.lit(0) for c in ("id", "vector", "score", "rank", "block")})
    expected = plain_negatives([(i, label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in rows], 30)
    columns = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = mining.hard_negatives(table, every=30)
    assert found.columns == columns and sorted(map(tuple, found.collect())) == expected and len(expected) > 500
    # Smaller blocks, chunks and leaves give the same answer.
    monkeypatch.setattr(mining, "BLOCK_ROWS", 200)
    assert sorted(map(tuple, mining.hard_negatives(table, every=30).collect())) == expected
    assert mining.hard_negatives(table.where("false")).count() == 0


def test_boxes_outside_the_answer_stay_closed(monkeypatch):
    vectors = np.random.default_rng(2).integers(-200, 200, (20_000, 2))
    tree = mining.PackedTree(np.arange(20_000), np.arange(20_000) % 3, vectors)
    search = mining.AnchorSearch(tree, -1, 1, np.array([3, 1]), True)
    scores, ids = search.best(mining.NO_LIMIT.min, 500, 10)
    every = vectors @ np.array([3, 1])
    allowed = np.flatnonzero((np.arange(20_000) % 3 == 1) & (every <= 500))
    assert ids.tolist() == allowed[np.lexsort((allowed, -every[allowed]))][:10].tolist() and (scores == every[ids]).all()
    assert len(search._rows) < len(tree.levels[0].first_id) / 4
