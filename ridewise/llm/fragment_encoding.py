"""Byte-level BPE encoding by forced boundaries, and decoding.

No merge can join two neighbouring bytes that stand next to each other in no token
of the vocabulary, so every such place is a certain cut. A word falls into fragments
there, each is merged on its own, and their ids are put together again. Fragments
and words repeat within a corpus, so a worker merges each once while it remembers it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.encoding import REMEMBERED_WORDS, text_chunks
from ridewise.llm.session import prepare, text_column

#: Byte-level vocabularies write every byte as one of the characters below this one.
ALPHABET = 0x200


class FragmentEncoder:
    """Ids and decoded text of a byte-level BPE file of the ``tokenizers`` library, word by word."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        rules = Tokenizer.from_file(tokenizer_path)
        self._normalise, self._split = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        with open(tokenizer_path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self._special = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        self.tokens = {i: t for t, i in [*self.ids.items(), *self.special.items()]}
        #: Rank and result of the merge of two neighbouring ids.
        self.merges = {(self.ids[a], self.ids[b]): (rank, self.ids[a + b])
                       for rank, (a, b) in enumerate(model["merges"])}
        self.joined = np.zeros((ALPHABET, ALPHABET), bool)
        for token in self.ids:
            codes = [*map(ord, token.removesuffix(self.word_end))]
            self.joined[codes[:-1], codes[1:]] = True
        self._words: dict[bytes, tuple[bytes, str]] = {}
        self._fragments: dict[str, tuple[bytes, str]] = {}

    def merge(self, symbols: list[int]) -> list[int]:
        """Apply the merges to the ids of a fragment's single bytes, the lowest rank first, from left to right."""
        after, before = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)]
        merges = self.merges
        queue = [(*merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapify(queue)
        while queue:
            _, made, i, pair = heappop(queue)
            j = after[i]
            if j < 0 or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j] = made, -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] >= 0:
                    pair = symbols[left], symbols[after[left]]
                    if pair in merges:
                        heappush(queue, (*merges[pair], left, pair))
        return [s for s in symbols if s >= 0]

    def _fragment(self, fragment: str) -> tuple[bytes, str]:
        """Ids and decoded text of a fragment; a space at its end marks the end of a word."""
        if fragment[-1] == " ":
            symbols = [*map(self.ids.__getitem__, fragment[:-2]), self.ids[fragment[-2] + self.word_end]]
        else:
            symbols = [*map(self.ids.__getitem__, fragment)]
        return self._written(self.merge(symbols))

    def _written(self, ids: list[int]) -> tuple[bytes, str]:
        return np.array(ids, "<u4").tobytes(), "".join(f" {self.tokens[i]}" for i in ids)

    def _learn(self, words: list[str]) -> list[tuple[bytes, str]]:
        """Encode words without white space or special tokens."""
        plain = [w.lower() if w.isascii() else self._normalise(w) for w in words]
        starts = [*accumulate((len(w) + 1 for w in plain), initial=0)]
        parts = self._split(" ".join(plain))
        if not parts:
            return [(b"", "")] * len(words)
        text = "".join(p + " " for p, _ in parts)
        codes = np.frombuffer(text.encode("utf-16-le"), "<u2")
        # A space follows the last byte of each part; a cut lies behind it and at every forced boundary.
        cut = ~self.joined[codes[:-1], codes[1:]] & (codes[1:] != ord(" "))
        ends = [*(np.flatnonzero(cut) + 1).tolist(), len(text)]
        known, found, start = self._fragments, [], 0
        for end in ends:
            fragment = text[start:end]
            if fragment not in known:
                known[fragment] = self._fragment(fragment)
            found.append(known[fragment])
            start = end
        word_of_part = np.searchsorted(starts, [at for _, (at, _) in parts], "right")
        part_ends = np.cumsum([len(p) + 1 for p, _ in parts])
        cuts = np.searchsorted(ends, part_ends[np.searchsorted(word_of_part, np.arange(1, len(words) + 1), "right") - 1])
        cuts[:word_of_part[0] - 1] = -1
        out, first = [], 0
        for last in (cuts + 1).tolist():
            own = found[first:last]
            out.append(own[0] if len(own) == 1 else (b"".join(i for i, _ in own), "".join(t for _, t in own)))
            first = last
        return out

    def encode(self, texts: list[str]) -> list[tuple[bytes, str]]:
        """Ids as little-endian unsigned 32-bit bytes and the decoded text of every whole text."""
        known = self._words
        if len(known) > REMEMBERED_WORDS:
            known.clear()
        if len(self._fragments) > REMEMBERED_WORDS:
            self._fragments.clear()
        # No token holds white space, so words at ASCII white space are encoded apart.
        split = [t.encode().split() for t in texts]
        new = [w for w in set().union(*split) if w not in known]
        decoded = b"\n".join(new).decode().split("\n") if new else []
        special = [bool(self._special.search(w)) for w in decoded]
        plain = [w for w, s in zip(decoded, special) if not s]
        for at in range(0, len(plain), 4096):
            part = plain[at:at + 4096]
            known.update(zip((w.encode() for w in part), self._learn(part)))
        for word in (w for w, s in zip(decoded, special) if s):
            pieces = []
            for piece in re.split(f"({self._special.pattern})", word):
                if piece:
                    pieces.append(self._written([self.special[piece]]) if piece in self.special else self._learn([piece])[0])
            known[word.encode()] = b"".join(i for i, _ in pieces), "".join(t for _, t in pieces)
        out = []
        for words in split:
            pairs = [*map(known.__getitem__, words)]
            out.append((b"".join([i for i, _ in pairs]), "".join([t for _, t in pairs])[1:]))
        return out


@lru_cache(maxsize=1)
def fragment_encoder(tokenizer_path: str) -> FragmentEncoder:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    return FragmentEncoder(tokenizer_path)


def encode_in_fragments(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Ids and decoded text of every document of ``docs`` (doc_id, text).

    ``tokenizer_path`` names a byte-level BPE file without a decoder, whose tokens hold
    no white space; the ids are those of the ``tokenizers`` library without added
    begin or end. Returns doc_id, ids (little-endian unsigned 32-bit) and decoded, the
    tokens joined by spaces. A null text counts as empty and has no ids. Texts are
    encoded whole, whatever their length. Repeated rows and missing ids are kept, other
    columns are ignored, and an empty table gives no rows.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = fragment_encoder(tokenizer_path)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_chunks(texts):
                ids, decoded = zip(*encoder.encode(texts[a:b]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[a:b], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs))
            .mapInArrow(run, "doc_id long, ids binary, decoded string"))
