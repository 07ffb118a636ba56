"""Corpus operators against their plain definitions. All texts here are made up for the tests."""

import random
import re
from collections import defaultdict

import numpy as np

from ridewise.llm.boosted_quality import BoostedTrees
from ridewise.llm.license_scan import PHRASES, scan_licenses
from ridewise.llm.linear_language import last_sampled_key


def test_language_samples_end_at_the_lowest_keys(spark):
    chosen = random.Random(5)
    rows = [("en" if i % 3 else "de", chosen.randrange(-2**40, 2**40)) for i in range(3000)] + [("fr", 7), ("fr", -7)]
    keys = defaultdict(list)
    for lang, key in rows:
        keys[lang].append(key)
    labelled = spark.createDataFrame(rows, "lang string, key long")
    for size in (1, 400, 5000):
        expected = {lang: sorted(found)[:size][-1] for lang, found in keys.items()}
        assert dict(map(tuple, last_sampled_key(labelled, size, salts=5).collect())) == expected
    assert last_sampled_key(labelled.limit(0), 400).isEmpty()


def plain_places(text):
    """Every place of a phrase, by trying all of them."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in found}))


def test_license_phrases_are_found_wherever_they_stand(spark):
    chosen = random.Random(11)
    words = "cc BY by all rights Reserved reserved general public license é 1".split()
    texts = [chosen.choice([" ", "-", ", "]).join(chosen.choices(words, k=chosen.randrange(60))) for _ in range(300)]
    texts += [None, "", "cc", "ccby", "CC-BY" * 3, "all rights reserved " * 5000, "general public", "É all rights\x00reserved"]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_places(texts[r.doc_id]), texts[r.doc_id]


def test_flat_trees_walk_like_plain_ones():
    chosen = np.random.default_rng(3)
    x = chosen.normal(size=(600, 5)).round(1)
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > -0.2)).astype(float)
    model = BoostedTrees(x[:400], y[:400], trees=30, depth=3)

    def walk(tree, row, node=0):
        if node >= model.column.shape[1]:
            return model.leaf[tree, node - model.column.shape[1]]
        right = row[model.column[tree, node]] > model.threshold[tree, node]
        return walk(tree, row, 2 * node + 1 + int(right))

    raw = [model.start + sum(walk(t, row) for t in range(30)) for row in x]
    assert np.allclose(model.predict(x), 1 / (1 + np.exp(-np.array(raw))))
    assert ((model.predict(x[400:]) >= 0.5) == y[400:]).mean() > 0.95
    assert np.allclose(BoostedTrees(x[:0], y[:0]).predict(x[:3]), 0.5) and (BoostedTrees(x, y * 0).predict(x) < 0.1).all()
