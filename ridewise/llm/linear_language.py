"""Language identification in two steps: the language family, then the language within it.

Texts are profiles of letter trigrams. One linear support vector machine per family
tells it from all others; within the winning family, one machine per pair of
languages votes. Closely related languages are thus only compared with each other,
on the trigrams that set them apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.session import prepare, text_column

#: Languages by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indic": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
UNKNOWN = "und"
TRIGRAM_BITS = 11
STEP_CHARS = 1_000_000


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def profile(text: str) -> np.ndarray:
    """Unit vector of hashed letter trigrams over the whole text; zero without a letter."""
    counts = np.zeros(1 << TRIGRAM_BITS)
    for at in range(0, len(text), STEP_CHARS):
        codes = np.frombuffer(f" {text[at:at + STEP_CHARS].lower()} ".encode("utf-32-le", "surrogatepass"), "<u4")
        letter = letters()[codes]
        codes = np.where(letter, codes, np.uint32(32))[letter | np.r_[True, letter[:-1]]]
        if letter.any():
            mixed = (codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1]) * np.uint32(0x85EBCA77) + codes[2:]
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE3D)
            counts += np.bincount(mixed >> np.uint32(32 - TRIGRAM_BITS), minlength=len(counts))
    weights = np.sqrt(counts)
    return (weights / max(np.linalg.norm(weights), 1e-12)).astype(np.float32)


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 400) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss; both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / positive.sum(), 0.5 / (~positive).sum()).astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    for step in range(steps):
        gap = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - (penalty * ahead - 2 * (x.T @ (share * y * gap))) / (penalty + 4)
        ahead = new + step / (step + 3) * (new - weights)
        weights = new
    return weights


class LanguageModel:
    """Machines between families and between the languages of each family."""

    def __init__(self, x: np.ndarray, langs: np.ndarray):
        family = {lang: name for name, members in FAMILIES.items() for lang in members}
        families = np.array([family.get(lang, lang) for lang in langs])
        self.families = sorted(set(families))
        self.members = {f: sorted(set(langs[families == f])) for f in self.families}
        self.family_machines = np.array(
            [fit_machine(x, families == f) for f in self.families] if len(self.families) > 1 else
            np.zeros((len(self.families), x.shape[1] + 1)), np.float32)
        self.pair_machines = {
            (a, b): fit_machine(x[(langs == a) | (langs == b)], langs[(langs == a) | (langs == b)] == a)
            for members in self.members.values() for a, b in combinations(members, 2)}

    def predict(self, x: np.ndarray) -> tuple[str, float]:
        """Language and score of one profile."""
        if not self.families or not x.any():
            return UNKNOWN, 0.0
        x = np.append(x, np.float32(1))
        margins = self.family_machines @ x
        best = int(margins.argmax())
        others = np.delete(margins, best)
        score = certainty((margins[best] - others.max()) / 2) if len(others) else 1.0
        members = self.members[self.families[best]]
        votes = {lang: [] for lang in members}
        for a, b in combinations(members, 2):
            margin = float(self.pair_machines[a, b] @ x)
            votes[a].append(margin)
            votes[b].append(-margin)
        lang = max(members, key=lambda m: (sum(v > 0 for v in votes[m]), sum(votes[m])))
        return lang, score * min(map(certainty, votes[lang]), default=1.0)


def certainty(margin: float) -> float:
    return float(1 / (1 + np.exp(-4 * np.clip(margin, -10, 10))))


def last_sampled_key(labelled: DataFrame, per_language: int, salts: int = 64) -> DataFrame:
    """Per ``lang``, the ``per_language``-th lowest ``key``, or the highest if there are fewer rows.

    Rows are ranked within shares of a language first, so that the largest language doesn't meet in one task.
    """
    shares = labelled.select("lang", "key", F.pmod("key", F.lit(salts)).alias("salt"))
    for group in (["lang", "salt"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("key"))
        shares = shares.withColumn("place", place).where(F.col("place") <= per_language)
    return shares.groupBy("lang").agg(F.max("key").alias("last"))


def fit_languages(docs: DataFrame, usable: Column, per_language: int = 400) -> LanguageModel:
    """Fit on the rows of ``docs`` (doc_id, text, lang) for which ``usable`` holds.

    At most ``per_language`` rows of each language, those with the lowest hashes,
    reach the driver, as profiles of fixed size.
    """
    prepare(docs.sparkSession)
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"),
        F.xxhash64("doc_id", "text").alias("key"))
    last = last_sampled_key(labelled, per_language)

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [profile(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(data, pa.binary())], names=["lang", "profile"])

    # One row per language: small enough to broadcast.
    chosen = (labelled.join(F.broadcast(last), "lang").where(F.col("key") <= F.col("last"))
              .dropDuplicates(["lang", "key"]).select("lang", "text")
              .mapInArrow(profiles, "lang string, profile binary").collect())
    chosen = sorted((r.lang, bytes(r.profile)) for r in chosen)
    x = np.array([np.frombuffer(p, np.float32) for _, p in chosen], np.float32).reshape(-1, 1 << TRIGRAM_BITS)
    langs = np.array([lang for lang, _ in chosen], object)
    seen = x.any(axis=1)
    return LanguageModel(x[seen], langs[seen])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score (0 to 1), predicted from the whole ``text`` alone.

    A text that is null or has no letter, or a model fitted on nothing, gives
    ``und`` and 0. All rows and columns stay; columns named like the added ones are
    overwritten.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(texts):
        import pandas as pd

        return pd.DataFrame([shared.value.predict(profile(t)) for t in texts], columns=["lang_pred", "score"])

    done = docs.drop("lang_pred", "score").withColumn("_found", predicted(text_column(docs)))
    return done.select("*", "_found.lang_pred", "_found.score").drop("_found")
