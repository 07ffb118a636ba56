"""Approximate nearest neighbours by how vectors order a set of pivots.

Near vectors see the same pivots nearby in a similar order. Each row is posted in
the inverted files of its nearest pivots with their places in its order. A query
reads the files of its own nearest pivots, which gives every posted row's footrule
distance between the two orders, and the best-ranked share of rows is compared
exactly. Landmarks, a few vectors spread over the table, tell each query at which
distance that share ends, so the rows compared do not depend on how rows are dealt
into blocks, and rows at equal distance are compared all or not at all.
"""

from __future__ import annotations

from collections import Counter
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.session import prepare
from ridewise.llm.vector_blocks import search_blocks, usable_vectors


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """Each vector's ``places`` nearest pivots, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :places]


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the unit ``vectors``, each the one farthest from all before it.

    Of many near copies only few are taken, so they do not crowd out the rest.
    """
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < count:
        nearest[chosen[-1]] = np.inf
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    return vectors[chosen]


class PermutationBlock:
    """Inverted files of the pivots over one block of rows."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, places: int):
        self.vectors, self.pivots, self.places = vectors, pivots, min(places, len(pivots))
        order = nearest_pivots(vectors, pivots, self.places)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        rows, place = np.divmod(by_pivot, self.places)
        cuts = np.searchsorted(order.ravel()[by_pivot], np.arange(1, len(pivots)))
        self.files = list(zip(np.split(rows, cuts), np.split(place.astype(np.int32), cuts)))

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """Per row, half of how far its footrule distance lies below that of a row sharing no pivot.

        With absent pivots counted at the first place not kept, each shared pivot
        lowers the distance by twice the places that follow the later of its two places.
        """
        out = np.zeros(len(self.vectors), np.int32)
        for place, pivot in enumerate(order):
            rows, places = self.files[pivot]
            out[rows] += self.places - np.maximum(places, place)
        return out


def nearest_of_block(ids, vectors, query_ids, queries, pivots, landmarks, places: int, share: float, k: int):
    """Positions of queries, row ids and inner products of the nearest rows found in a block."""
    cut = len(landmarks) > 0 and vectors.shape[1] == pivots.shape[1]
    if cut:
        block, marks = PermutationBlock(vectors, pivots, places), PermutationBlock(landmarks, pivots, places)
        orders = nearest_pivots(queries, pivots, places)
        # At least k + 1 landmarks, each a vector of the table, so that the cut leaves k answers besides the query.
        last = len(landmarks) - min(len(landmarks), max(ceil(share * len(landmarks)), k + 1))
    positions, found, scores = [], [], []
    for i, query in enumerate(queries):
        if cut:
            edge = np.partition(marks.closeness(orders[i]), last)[last] if last else 0
            rows = np.flatnonzero(block.closeness(orders[i]) >= edge)
        else:
            rows = np.arange(len(ids))
        rows = rows[ids[rows] != query_ids[i]]
        score = (vectors[rows] * query).sum(axis=1)
        if len(rows) > k:
            edge = np.partition(score, len(rows) - k)[len(rows) - k]
            kept = np.flatnonzero(score >= edge)
            rows, score = rows[kept], score[kept]
        best = np.lexsort((ids[rows], -score))[:k]
        positions.append(np.full(len(best), i))
        found.append(ids[rows[best]])
        scores.append(score[best])
    return np.concatenate(positions), np.concatenate(found), np.concatenate(scores)


def nearest_neighbours(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", every: int = 20,
                       k: int = 20, pivots: int = 128, places: int = 64, share: float = 0.25,
                       landmarks: int = 384, least_rows: int = 400) -> DataFrame:
    """Nearest rows by inner product for each row whose id is divisible by ``every``.

    Pivots and landmarks are spread over a sample of distinct vectors, four times as
    many, picked by a hash of their content; only the sample reaches the driver.
    Every row is indexed by its ``places`` nearest pivots. Rows whose footrule
    distance is among that of the nearest ``share`` of landmarks are compared
    exactly, or of a larger share that stands for ``least_rows`` rows. Returns query_id,
    rank (from 1), vec_id and score; ties go to the smaller id, and rows with the
    query's own id are no candidates. Vectors that are null, empty, zero or hold a
    null or non-finite component take no part, nor do rows without an id. Other
    columns are ignored; an empty table gives no rows.
    """
    prepare(table.sparkSession)
    rows = usable_vectors(table, id_column, vector_column, lambda x: x).where(F.exists("vector", lambda x: x != 0))
    share = max(share, min(1.0, least_rows / max(1, rows.count())))
    picked = rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(4 * (pivots + landmarks)).collect()
    length = Counter(len(r.vector) for r in picked).most_common(1)[0][0] if picked else 1
    sample = np.array([r.vector for r in picked if len(r.vector) == length], np.float64).reshape(-1, length)
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centres = spread_out(sample, min(pivots + landmarks, len(sample))) if len(sample) else sample
    marks = centres[pivots:] if len(centres) > 2 * pivots else centres
    return search_blocks(
        rows, every, k, "double",
        lambda i, v, q, w: nearest_of_block(i, v, q, w, centres[:pivots], marks, places, share, k))
