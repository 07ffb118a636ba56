"""Packing of tokenised documents into training sequences of fixed capacity.

Pieces arrive one by one and go into the open sequence that they fill best. Only
a fixed number of sequences is open at a time; they sit in lists by free space,
and a bitset over free space finds the tightest fit in one step. When one more
has to open, the fullest closes. Memory is therefore bounded, whatever the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.llm.encoding import encoder, text_chunks
from ridewise.llm.session import prepare, text_column

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and cut documents longer than ``capacity`` tokens.

    One row per piece: doc_id, piece (from 0), start (the document's tokens before
    it), length and ids (little-endian unsigned 32-bit). Each document ends with
    ``end_id``, so a null or empty text is one piece of one token. Repeated rows
    and missing ids are kept; other columns are ignored.
    """
    prepare(docs.sparkSession)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenize = encoder(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            for a, b in text_chunks(texts):
                rows = [
                    (doc, at // (4 * capacity), at // 4, e[at:at + 4 * capacity])
                    for doc, e in zip(ids[a:b], (t + end for t in tokenize.encode(texts[a:b])))
                    for at in range(0, len(e), 4 * capacity)
                ]
                doc, piece, start, tokens = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                    pa.array([len(t) // 4 for t in tokens], pa.int64()), pa.array(tokens, pa.binary()),
                ], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs)).mapInArrow(cut, PIECE_SCHEMA)


class OpenSequences:
    """A fixed number of open sequences in lists by free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.opened = self.count = self.spaces = 0
        self.by_space: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``length`` tokens."""
        fits = self.spaces >> length
        if fits:
            free = (fits & -fits).bit_length() - 1 + length
            sequence = self._take(free)
        else:
            if self.count == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            free, sequence = self.capacity, self.opened
            self.opened += 1
        if free > length:
            left = free - length
            self.by_space.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        """Remove one sequence with ``free`` tokens left."""
        same = self.by_space[free]
        sequence = same.pop()
        if not same:
            self.spaces &= ~(1 << free)
        self.count -= 1
        return sequence


def pack_pieces(pieces: DataFrame, capacity: int, open_sequences: int = 4096) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length and any payload columns).

    Pieces are spread by a hash, so that long and short ones mix and every task
    packs its own share; a sequence never spans tasks. Offsets within a sequence
    are gapless from 0. ``length`` must lie between 1 and ``capacity``. An empty
    table stays empty; columns named like the added ones are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 36
        sequences = OpenSequences(capacity, open_sequences)
        for batch in batches:
            placed = np.array([sequences.place(n) for n in batch.column("length").to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(first + placed[:, 0]), pa.array(placed[:, 1])],
                names=[*batch.schema.names, "sequence_id", "offset"])

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    return (
        pieces.repartition(F.xxhash64("doc_id", "piece"))
        .sortWithinPartitions(F.xxhash64(F.lit("order"), "doc_id", "piece", "length"), "doc_id", "piece", "length")
        .mapInArrow(pack, schema)
    )
