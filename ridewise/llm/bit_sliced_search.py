"""Exact top-k inner products over a bit-sliced index.

Components are quantised to integers and stored as bitmaps, one per dimension and
bit, with a bit per row. A query adds the slices that its weights call for with
bitmap arithmetic, which gives the slices of all rows' scores at once. Going from
the most significant score slice down, bitmaps of certain and of undecided rows
narrow to the top rows; what stays undecided at the end ties on the exact score
and goes to the smallest ids.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.session import prepare
from ridewise.llm.vector_blocks import search_blocks, usable_vectors

#: Bytes of bitmaps that one group of queries adds at a time.
GROUP_BYTES = 4_000_000


def bits(values: np.ndarray, width: int) -> np.ndarray:
    """Bitmaps [column, bit, word] of non-negative integers [row, column]; rows fill up whole 64-bit words."""
    rows, columns = values.shape
    out = np.zeros((columns, width, -(-rows // 64) * 8), np.uint8)
    for b in range(width):
        packed = np.packbits(((values >> b) & 1).astype(np.uint8), axis=0, bitorder="little")
        out[:, b, :packed.shape[0]] = packed.T
    return out.view(np.uint64)


class SlicedBlock:
    """The bitmaps of one block of rows."""

    def __init__(self, vectors: np.ndarray):
        self.rows, self.dimensions = vectors.shape
        low = vectors.min(axis=0)
        self.width = max(1, int((vectors - low).max()).bit_length())
        slices = bits(vectors - low, self.width)
        # A negative weight adds the complement instead: w * x = |w| * (top - x) + constant.
        self.slices = np.concatenate([slices.reshape(-1, slices.shape[2]), ~slices.reshape(-1, slices.shape[2]),
                                      np.zeros((1, slices.shape[2]), np.uint64)])
        self.valid = bits(np.ones((self.rows, 1), np.int64), 1)[0, 0]

    def score_slices(self, weights: np.ndarray) -> np.ndarray:
        """Bitmaps [query, bit, word] of every row's score, up to a constant of each query."""
        size = np.abs(weights)
        top = max(1, int(size.sum(axis=1).max() * ((1 << self.width) - 1)).bit_length())
        query, dimension, bit = np.nonzero((size[:, :, None] >> np.arange(max(1, int(size.max()).bit_length()))) & 1)
        first = (dimension + np.where(weights[query, dimension] < 0, self.dimensions, 0)) * self.width
        steps = np.arange(self.width)
        place = (query * top + bit)[:, None] + steps
        order = np.argsort(place, axis=None, kind="stable")
        place, source = place.ravel()[order], (first[:, None] + steps).ravel()[order]
        starts = np.searchsorted(place, np.arange(len(weights) * top))
        slot = np.arange(len(place)) - starts[place]
        chosen = np.full((len(weights) * top, max(2, int(slot.max(initial=0)) + 1)), len(self.slices) - 1)
        chosen[place, slot] = source
        terms = self.slices[chosen.reshape(len(weights), top, -1)]
        while terms.shape[2] > 2:  # three bitmaps of one weight become one, and a carry of the next weight
            third = terms.shape[2] // 3
            a, b, c = (terms[:, :, i * third:(i + 1) * third] for i in range(3))
            odd = a ^ b
            carry = np.zeros_like(odd)
            carry[:, 1:] = ((a & b) | (odd & c))[:, :-1]
            terms = np.concatenate([odd ^ c, carry, terms[:, :, 3 * third:]], axis=2)
        out = np.empty((len(weights), top, terms.shape[3]), np.uint64)
        carry = np.zeros_like(out[:, 0])
        for i in range(top):
            a, b = terms[:, i, 0], terms[:, i, 1]
            odd = a ^ b
            out[:, i] = odd ^ carry
            carry = (a & b) | (odd & carry)
        return out

    def top(self, weights: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Bitmaps of the rows certainly among the ``k`` highest scores, and of those that tie for what is left."""
        scores = self.score_slices(weights)
        certain, open_rows = np.zeros_like(allowed), allowed.copy()
        for i in range(scores.shape[1] - 1, -1, -1):
            high = open_rows & scores[:, i]
            with_high = certain | high
            few = np.bitwise_count(with_high).sum(axis=1, dtype=np.int64)[:, None] <= k
            certain = np.where(few, with_high, certain)
            open_rows = np.where(few, open_rows ^ high, high)
        return certain, open_rows


def rows_of(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_of_block(ids, vectors, query_ids, queries, k: int):
    """Positions of queries, row ids and exact scores of each query's ``k`` best rows in a block sorted by id."""
    block = SlicedBlock(vectors)
    positions, found, scores = [], [], []
    group = max(1, GROUP_BYTES // (block.valid.nbytes * block.dimensions * block.width * 4))
    for start in range(0, len(queries), group):
        weights = queries[start:start + group]
        allowed = np.repeat(block.valid[None], len(weights), axis=0)
        own = np.searchsorted(ids, query_ids[start:start + group]), np.searchsorted(ids, query_ids[start:start + group], "right")
        for i, (a, b) in enumerate(zip(*own)):
            for row in range(a, b):
                allowed[i, row // 64] &= ~np.uint64(1 << (row % 64))
        certain, ties = block.top(weights, allowed, k)
        for i, weight in enumerate(weights):
            sure = rows_of(certain[i])
            rows = np.concatenate([sure, rows_of(ties[i])[:k - len(sure)]])
            positions.append(np.full(len(rows), start + i))
            found.append(ids[rows])
            scores.append(vectors[rows] @ weight)
    return np.concatenate(positions), np.concatenate(found), np.concatenate(scores)


def top_inner_products(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                       scale: int = 256, every: int = 50, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each row whose id is divisible by ``every``.

    Components count as ``floor(scale * x)``; inner products must fit into 64
    bits. Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id, and rows with the query's own id are no candidates. Vectors that are null,
    empty or hold a null or non-finite component take no part, nor do rows without
    an id. Other columns are ignored; an empty table gives no rows.
    """
    prepare(table.sparkSession)
    rows = usable_vectors(table, id_column, vector_column, lambda x: F.floor(x * scale).cast("long"))
    return search_blocks(rows, every, k, "long", lambda i, v, q, w: top_of_block(i, v, q, w, k))
