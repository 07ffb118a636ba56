"""Fill-in-the-middle samples: a document's middle moves to the end, behind markers.

A rolling hash over the bytes cuts texts into chunks at places that depend on nearby
content only, so passages that documents share become equal chunks. A cache keyed by
the chunk itself remembers what its edges and words add to a count. The combined
counts give a document's number of units and the chunk that holds a wanted cut;
only that chunk is searched.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.llm.session import prepare, text_column

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: A chunk ends where this many high bits of the rolling hash are zero: every 1024 bytes on average.
CUT_BITS = 10
SHORTEST, LONGEST = 256, 8192
#: Bytes of chunks that a worker remembers before it starts afresh.
REMEMBERED_BYTES = 64_000_000

_GEAR = np.random.default_rng(20_240_229).integers(0, 2**32, 256, np.uint32)
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def chunk_ends(data: bytes) -> list[int]:
    """Where the chunks of ``data`` end; every chunk but the last holds SHORTEST to LONGEST bytes."""
    if len(data) <= SHORTEST:
        return [len(data)] if data else []
    rolling = _GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8, 16):  # each value then covers the last 32 bytes
        rolling[step:] += rolling[:-step] << np.uint32(step)
    wanted = np.flatnonzero(rolling >> np.uint32(32 - CUT_BITS) == 0) + 1
    ends, at = [], 0
    while len(data) - at > SHORTEST:
        place = np.searchsorted(wanted, at + SHORTEST)
        at = min(at + LONGEST, len(data), int(wanted[place]) if place < len(wanted) else len(data))
        ends.append(at)
    return ends if at == len(data) else [*ends, len(data)]


class UnitCounter:
    """Counts units: a word with the white space before it, or white space that ends a text."""

    def __init__(self):
        self._known: dict[bytes, tuple[int, bool, bool]] = {}
        self._size = 0

    def _summary(self, chunk: bytes) -> tuple[int, bool, bool]:
        """Words of a chunk, and whether a word touches its start and its end."""
        found = self._known.get(chunk)
        if found is None:
            if self._size > REMEMBERED_BYTES:
                self._known.clear()
                self._size = 0
            found = len(chunk.split()), not chunk[:1].isspace(), not chunk[-1:].isspace()
            self._known[chunk] = found
            self._size += len(chunk)
        return found

    def count(self, data: bytes) -> CountedText:
        ends = chunk_ends(data)
        finished, words, inside = [], 0, False
        for start, end in pairwise([0, *ends]):
            own, touches_start, touches_end = self._summary(data[start:end])
            if start:
                # A word that goes on in this chunk was counted before and is not finished there.
                finished.append(words - (inside and touches_start))
            words += own - (inside and touches_start)
            inside = touches_end
        finished.append(words)
        return CountedText(data, ends, finished, words + (bool(data) and not inside))


class CountedText:
    """A text with its number of units and the words finished by the end of each chunk."""

    def __init__(self, data: bytes, ends: list[int], finished: list[int], units: int):
        self.data, self.ends, self.finished, self.units = data, ends, finished, units

    def end_of(self, unit: int) -> int:
        """Where the given unit ends, counted from 1, in bytes; 0 stands for the start."""
        if unit == 0:
            return 0
        chunk = bisect_left(self.finished, unit)
        if chunk == len(self.finished):
            return len(self.data)
        start, before = (self.ends[chunk - 1], self.finished[chunk - 1]) if chunk else (0, 0)
        return next(islice(_WORD.finditer(self.data, start, self.ends[chunk]), unit - before - 1, None)).end()


@lru_cache(maxsize=1)
def unit_counter() -> UnitCounter:
    """The worker's counter, kept between tasks."""
    return UnitCounter()


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, suffix_first_percent: int = 80) -> DataFrame:
    """Turn ``percent`` percent of the documents of ``docs`` (doc_id, text) into fill-in-the-middle samples.

    Returns a row per row of ``docs``: doc_id, n (units), form, prefix_chars,
    middle_chars and output. Both cuts lie between units and are drawn from a hash of
    ``seed`` and doc_id, as is the form: ``psm`` puts prefix, suffix and middle in this
    order, each behind its marker, and ``spm`` starts with the suffix. ``plain`` texts stay as
    they are and have no lengths: those not drawn, empty ones, and those that hold a
    marker. A null text counts as empty; rows without an id are drawn as for an empty
    id. Whole texts are used, whatever their length. Repeated rows give equal
    samples, other columns are ignored, and an empty table gives no rows.
    """
    prepare(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))

    def sample(text: str, first: int, second: int, drawn: int, order: int) -> tuple:
        data = text.encode()
        counted = unit_counter().count(data)
        n = counted.units
        if not text or drawn % 100 >= percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
            return n, "plain", None, None, text
        a, b = (counted.end_of(u) for u in sorted((first % (n + 1), second % (n + 1))))
        prefix, middle, suffix = data[:a].decode(), data[a:b].decode(), data[b:].decode()
        if order % 100 < suffix_first_percent:
            return n, "spm", len(prefix), len(middle), f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
        return n, "psm", len(prefix), len(middle), f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        for batch in batches:
            rows = [sample(t, *d) for t, d in zip(batch.column("text").to_pylist(), batch.column("draws").to_pylist())]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs), draws.alias("draws")).mapInArrow(
        run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text that a sample was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
