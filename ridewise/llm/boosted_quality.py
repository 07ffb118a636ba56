"""Quality scores of documents from boosted trees over document statistics.

Every text becomes a short row of numbers: how its characters, words and lines are
made up, on average and in its worst line. Trees are grown on histograms of these
numbers and kept as flat arrays, so that a batch of documents walks down all trees
at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.session import prepare, text_column

LOWER, UPPER, DIGIT, SPACE, LINE, STOP, SYMBOL = range(7)
KINDS = 7
#: A line shorter than this says little about its make-up and is left out of the worst line.
LINE_CHARS = 20
BINS = 64


@lru_cache(maxsize=1)
def kinds() -> np.ndarray:
    """The kind of each code point; letters without case count as lower case."""
    def kind(c: str) -> int:
        if c == "\n":
            return LINE
        if c.isspace():
            return SPACE
        if c.isalpha():
            return UPPER if c.isupper() else LOWER
        return DIGIT if c.isdigit() else STOP if c in ".,;:'\"?()-" else SYMBOL

    return np.fromiter((kind(chr(c)) for c in range(0x110000)), np.int64, 0x110000)


def statistics(text: str) -> np.ndarray:
    """The numbers that describe a text; zeros for an empty one."""
    if not text:
        return np.zeros(2 * KINDS + 10)
    kind = kinds()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")]
    line = np.cumsum(kind == LINE)
    per_line = np.bincount(line * KINDS + kind, minlength=(line[-1] + 1) * KINDS).reshape(-1, KINDS)
    length = per_line.sum(axis=1)
    long_lines = per_line[length >= LINE_CHARS] / length[length >= LINE_CHARS, None]
    total = per_line.sum(axis=0)
    words, lines = text.split(), text.split("\n")
    sizes = np.fromiter(map(len, words), np.int64, len(words)) if words else np.zeros(1)
    return np.concatenate([
        total / len(text),
        long_lines.max(axis=0) if len(long_lines) else total / len(text),
        [np.log1p(len(words)), np.log1p(len(lines)), sizes.mean(), sizes.std(), sizes.max(),
         len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines), length.mean(),
         long_lines[:, LOWER].min() if len(long_lines) else total[LOWER] / len(text),
         np.count_nonzero((kind[1:] == kind[:-1]) & (kind[1:] == SYMBOL)) / len(text)],
    ])


class BoostedTrees:
    """Complete binary trees of equal depth in flat arrays: split columns, thresholds and leaves."""

    def __init__(self, x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
                 least: float = 1.0):
        self.depth, inner = depth, 2**depth - 1
        self.column = np.zeros((trees, inner), np.int64)
        self.threshold = np.full((trees, inner), np.inf)
        self.leaf = np.zeros((trees, inner + 1))
        mean = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(mean / (1 - mean)))
        if not len(y):
            return
        edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0, method="lower").T
        binned = np.stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)], axis=1)
        columns = x.shape[1]
        cells = np.arange(columns) * BINS + binned
        raw = np.full(len(y), self.start)
        for t in range(trees):
            p = 1 / (1 + np.exp(-raw))
            slope, bend = p - y, p * (1 - p)
            node = np.zeros(len(y), np.int64)
            for level in range(depth):
                width, first = 2**level, 2**level - 1
                place = ((node - first)[:, None] * columns * BINS + cells).ravel()
                g, h = (np.bincount(place, np.repeat(v, columns), width * columns * BINS)
                        .reshape(width, columns, BINS).cumsum(axis=2) for v in (slope, bend))
                all_g, all_h = g[:, :1, -1:], h[:, :1, -1:]
                gain = g**2 / (h + 1) + (all_g - g)**2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                gain[(h < least) | (all_h - h < least)] = 0
                best = gain[:, :, :-1].reshape(width, -1).argmax(axis=1)
                column, cut = np.divmod(best, BINS - 1)
                useful = gain[np.arange(width), column, cut] > 1e-6
                self.column[t, first:first + width] = column
                self.threshold[t, first:first + width] = np.where(useful, edges[column, cut], np.inf)
                node = self._step(t, node, x)
            leaf = node - inner
            g, h = (np.bincount(leaf, v, inner + 1) for v in (slope, bend))
            self.leaf[t] = -rate * g / (h + 1)
            raw += self.leaf[t, leaf]

    def _step(self, tree: int, node: np.ndarray, x: np.ndarray) -> np.ndarray:
        right = x[np.arange(len(x)), self.column[tree, node]] > self.threshold[tree, node]
        return 2 * node + 1 + right

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        raw = np.full(len(x), self.start)
        for t in range(len(self.leaf)):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.depth):
                node = self._step(t, node, x)
            raw += self.leaf[t, node - self.column.shape[1]]
        return 1 / (1 + np.exp(-raw))


def matrix_of(texts) -> np.ndarray:
    return np.array([statistics(t) for t in texts]).reshape(len(texts), 2 * KINDS + 10)


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = 20_000) -> BoostedTrees:
    """Fit on ``labels`` (doc_id, quality) for which ``usable`` holds, joined with the texts of ``docs``.

    At most ``sample`` labelled ids, those with the lowest hashes, take part; only
    their statistics reach the driver. An id with both labels counts as 0. Without
    labels every score is 0.5.
    """
    prepare(docs.sparkSession)
    chosen = (labels.where(usable & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [statistics(t).tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("quality"), pa.array(data, pa.binary())],
                names=["doc_id", "quality", "statistics"])

    # At most ``sample`` ids with a label each: small enough to broadcast.
    rows = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs))
            .join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
            .mapInArrow(describe, "doc_id long, quality int, statistics binary").dropDuplicates().collect())
    rows.sort(key=lambda r: (r.doc_id, bytes(r.statistics)))
    x = np.array([np.frombuffer(r.statistics) for r in rows]).reshape(-1, 2 * KINDS + 10)
    return BoostedTrees(x, np.array([r.quality for r in rows], np.float64))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from 0.5 on), from the whole ``text`` alone.

    A null text counts as empty. All rows and columns stay; columns named like the
    added ones are overwritten.
    """
    spark = prepare(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(texts):
        import pandas as pd

        return pd.Series(shared.value.predict(matrix_of(texts)))

    return (docs.drop("score", "predicted").withColumn("score", scored(text_column(docs)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
