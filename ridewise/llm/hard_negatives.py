"""Hard negatives for training of embeddings, found in packed R-trees.

Rows are dealt into blocks, and each block is packed into a tree by sort-tile-recursive
order: slabs by label first, then by the coordinates that spread most. A box bounds
its rows coordinate by coordinate, which bounds their inner product with an anchor.
A queue opens the most promising box first and leaves out boxes outside the wanted
scores; it ends when no box can reach the last place of the answer any more.
"""

from __future__ import annotations

from heapq import heappop, heappush
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.session import prepare, stored
from ridewise.llm.vector_blocks import BLOCK_ROWS, by_length, usable_vectors

LEAF_ROWS, CHILDREN = 128, 16
NO_LIMIT = np.iinfo(np.int64)


def packed_order(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Sort-tile-recursive order of the rows; consecutive runs of LEAF_ROWS rows make the leaves."""
    widest = np.argsort(-vectors.astype(np.float64).std(axis=0), kind="stable")

    def tiled(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        leaves = ceil(len(rows) / LEAF_ROWS)
        if leaves <= 1 or axis > len(widest):
            return [rows]
        key = vectors[rows, widest[axis - 1]] if axis else labels[rows]
        slabs = min(leaves, len(np.unique(key))) if axis == 0 else ceil(leaves ** (1 / (len(widest) + 1 - axis)))
        rows = rows[np.lexsort((ids[rows], key))]
        size = ceil(leaves / slabs) * LEAF_ROWS
        return [part for at in range(0, len(rows), size) for part in tiled(rows[at:at + size], axis + 1)]

    return np.concatenate(tiled(np.arange(len(ids)), 0))


class Level:
    """The boxes of one level: bounds per coordinate, range of labels and smallest id."""

    def __init__(self, low, high, first_label, last_label, first_id):
        self.low, self.high = low, high
        self.first_label, self.last_label, self.first_id = first_label, last_label, first_id

    def grouped(self, size: int) -> Level:
        """One box around each run of ``size`` boxes."""
        starts = np.arange(0, len(self.first_id), size)
        return Level(np.minimum.reduceat(self.low, starts), np.maximum.reduceat(self.high, starts),
                     np.minimum.reduceat(self.first_label, starts), np.maximum.reduceat(self.last_label, starts),
                     np.minimum.reduceat(self.first_id, starts))


class PackedTree:
    """An R-tree over the rows of one block."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        order = packed_order(ids, labels, vectors)
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.levels = [Level(self.vectors, self.vectors, self.labels, self.labels, self.ids).grouped(LEAF_ROWS)]
        while len(self.levels[-1].first_id) > 1:
            self.levels.append(self.levels[-1].grouped(CHILDREN))


class AnchorSearch:
    """Searches of one anchor in one tree; what it computed for a box serves all its searches."""

    def __init__(self, tree: PackedTree, own_id: int, label: int, weights: np.ndarray, same_label: bool):
        self.tree, self.own_id, self.label, self.weights, self.same_label = tree, own_id, label, weights, same_label
        self.rising, self.falling = np.maximum(weights, 0), np.minimum(weights, 0)
        self._boxes: dict[tuple[int, int], list[tuple[int, int, int, int]]] = {}
        self._rows: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def boxes(self, depth: int, start: int) -> list[tuple[int, int, int, int]]:
        """(lowest score, highest score, smallest id, number) of the sibling boxes from ``start`` that hold wanted labels."""
        if (depth, start) not in self._boxes:
            level, part = self.tree.levels[depth], slice(start, start + CHILDREN)
            low, high = level.low[part], level.high[part]
            first, last = level.first_label[part], level.last_label[part]
            wanted = (first <= self.label) & (self.label <= last) if self.same_label else (
                (first != self.label) | (last != self.label))
            columns = (low @ self.rising + high @ self.falling, high @ self.rising + low @ self.falling,
                       level.first_id[part], np.arange(start, start + len(first)))
            self._boxes[depth, start] = list(zip(*(c[wanted].tolist() for c in columns)))
        return self._boxes[depth, start]

    def rows(self, leaf: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of a leaf's rows with wanted labels."""
        if leaf not in self._rows:
            part = slice(leaf * LEAF_ROWS, (leaf + 1) * LEAF_ROWS)
            ids = self.tree.ids[part]
            wanted = ((self.tree.labels[part] == self.label) == self.same_label) & (ids != self.own_id)
            self._rows[leaf] = (self.tree.vectors[part] @ self.weights)[wanted], ids[wanted]
        return self._rows[leaf]

    def best(self, low: int, high: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the ``k`` first rows with a score from ``low`` to ``high``."""
        scores, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        queue = []

        def add(depth: int, start: int) -> None:
            for least, most, first_id, box in self.boxes(depth, start):
                if least <= high and most >= low:
                    heappush(queue, (-min(most, high), first_id, depth, box))

        add(len(self.tree.levels) - 1, 0)
        while queue:
            reach, first_id, depth, box = heappop(queue)
            if len(ids) == k and (reach, first_id) > (-scores[-1], ids[-1]):
                break
            if depth:
                add(depth - 1, box * CHILDREN)
                continue
            own_scores, own_ids = self.rows(box)
            fits = (own_scores >= max(low, scores[-1] if len(ids) == k else low)) & (own_scores <= high)
            if fits.any():
                scores, ids = np.concatenate([scores, own_scores[fits]]), np.concatenate([ids, own_ids[fits]])
                first = np.lexsort((ids, -scores))[:k]
                scores, ids = scores[first], ids[first]
        return scores, ids


def find(rows: DataFrame, searches: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The first ``k`` of ``rows`` (id, label, vector) for each of ``searches``, with ``rank``, ``found_id`` and ``score``.

    ``searches`` has a key of the anchor, its anchor_id, anchor_label and weights (its vector), positive_id
    and positive_score to carry along, and the least and highest wanted score, low and high.
    """
    spark = rows.sparkSession
    total, asked = rows.count(), searches.count()
    blocks = max(ceil(total / BLOCK_ROWS), min(spark.sparkContext.defaultParallelism, ceil(total / 1024)), 1)
    chunks = max(ceil(asked / BLOCK_ROWS), 1)
    carried = ["anchor", "anchor_id", "positive_id", "positive_score"]

    def each(count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def run(block: pa.Table, chunk: pa.Table) -> pa.Table:
        out = []
        if block.num_rows and chunk.num_rows:
            ids, labels = (block.column(c).to_numpy() for c in ("id", "label"))
            trees = {length: PackedTree(ids[at], labels[at], vectors) for length, (at, vectors) in by_length(block).items()}
            before = search = None
            for ask in chunk.sort_by("anchor").to_pylist():
                if len(ask["weights"]) not in trees:
                    continue
                if ask["anchor"] != before:
                    before, weights = ask["anchor"], np.array(ask["weights"], np.int64)
                    search = AnchorSearch(trees[len(weights)], ask["anchor_id"], ask["anchor_label"], weights, same_label)
                scores, found = search.best(ask["low"], ask["high"], k)
                out += [(*(ask[c] for c in carried), i, s) for s, i in zip(scores.tolist(), found.tolist())]
        columns = list(zip(*out)) or [()] * 6
        return pa.table({c: pa.array(v, pa.int64()) for c, v in zip([*carried, "found_id", "score"], columns)})

    left = rows.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), each(chunks).alias("chunk"))
    right = searches.select("*", F.pmod("anchor", F.lit(chunks)).cast("int").alias("chunk"), each(blocks).alias("block"))
    first = Window.partitionBy("anchor", "positive_id", "positive_score").orderBy(F.desc("score"), "found_id")
    # Every pair of a block and a chunk is a task's worth of work, so small data still use the whole cluster.
    return (
        left.repartition(blocks * chunks, "block", "chunk").groupBy("block", "chunk")
        .cogroup(right.repartition(blocks * chunks, "block", "chunk").groupBy("block", "chunk"))
        .applyInArrow(run, ", ".join(f"{c} long" for c in [*carried, "found_id", "score"]))
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
    )


def hard_negatives(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label", scale: int = 256, every: int = 100, positives: int = 5,
                   negatives: int = 10, low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Rows of other labels that look like an anchor, though clearly less than a positive does.

    Anchors are the rows whose id is divisible by ``every``; components count as ``floor(scale *
    x)``, and inner products must fit into 64 bits. An anchor's positives are the ``positives`` rows of its
    label with the highest inner product. For each, the ``negatives`` first rows of other
    labels whose score is ``low_percent`` to ``high_percent`` percent of the positive's are returned:
    anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score. Ties go to
    the smaller id. A positive with a negative score has no negatives.

    Rows without an id or a label, and vectors that are null, empty or hold a null or
    non-finite component take no part. Repeated rows count once, and rows with the anchor's own id
    are neither positives nor negatives. Vectors are only compared with those of their length.
    Other columns are ignored; an empty table gives no rows.
    """
    prepare(table.sparkSession)
    chosen = table.where(F.col(label_column).isNotNull())
    rows = usable_vectors(chosen, id_column, vector_column, lambda x: F.floor(x * scale).cast("long"),
                          F.col(label_column).cast("long").alias("label"))
    rows = stored(rows.dropDuplicates(), "vectors")
    anchors = rows.where(F.col("id") % every == 0).select(
        F.xxhash64("id", "label", "vector").alias("anchor"), F.col("id").alias("anchor_id"),
        F.col("label").alias("anchor_label"), F.col("vector").alias("weights"))
    none = F.lit(None).cast("long")
    wanted = anchors.select("*", none.alias("positive_id"), none.alias("positive_score"),
                            F.lit(int(NO_LIMIT.min)).alias("low"), F.lit(int(NO_LIMIT.max)).alias("high"))
    positive = stored(find(rows, wanted, True, positives).select(
        "anchor", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = anchors.join(positive.where("positive_score >= 0"), "anchor").select(
        "*", F.expr(f"({low_percent} * positive_score + 99) div 100").alias("low"),
        F.expr(f"({high_percent} * positive_score) div 100").alias("high"))
    return find(rows, windows, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
