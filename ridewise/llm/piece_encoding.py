"""SentencePiece BPE encoding by vectorised merge rounds, and decoding.

All new words of a batch lie in one flat symbol array. Each round finds the best
pair rank of every word, merges that pair at all its leftmost places in all words
at once and compacts the array; words without a mergeable pair leave. Pieces never
join a space to what precedes it, so words merge independently, and a word is
merged once per worker.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.llm.encoding import REMEMBERED_WORDS, text_chunks
from ridewise.llm.session import prepare, text_column

SPACE = "▁"
NEVER = np.iinfo(np.int32).max


class PieceEncoder:
    """Ids of a SentencePiece BPE model with byte fallback, as little-endian unsigned 32-bit bytes."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        self.processor = model = SentencePieceProcessor(model_file=model_path)
        self.size = size = model.vocab_size()
        ids = range(size)
        pieces = {model.id_to_piece(i): i for i in ids
                  if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        if not any(map(model.is_byte, ids)):
            raise ValueError("The model has no byte pieces")
        self.first_byte = model.piece_to_id("<0x00>")
        scores = np.array([model.get_score(i) for i in ids])
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        crossing = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in pieces)
        self._unit = re.compile("(?s).+" if crossing else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        # A character without a piece stands for itself beyond the vocabulary until it turns into bytes.
        self.symbol = np.arange(size, size + 0x110000, dtype=np.int64)
        for p, i in pieces.items():
            if len(p) == 1:
                self.symbol[ord(p)] = i
        pairs = sorted(
            (pieces[p[:cut]] * size + pieces[p[cut:]], i)
            for p, i in pieces.items() for cut in range(1, len(p)) if p[:cut] in pieces and p[cut:] in pieces)
        self.pair_keys, self.pair_ids = (np.array(x, np.int64) for x in zip(*pairs))
        # Pieces that can go on to a piece of no worse rank must merge one at a time to keep the model's order.
        left, right = np.divmod(self.pair_keys, size)
        made = self.rank[self.pair_ids]
        self.hasty = np.zeros(size, bool)
        for part in (left, right):
            self.hasty[part[(made < self.rank[part]) | ((made == self.rank[part]) & (left != right))]] = True
        self._known: dict[str, bytes] = {}

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair of symbols forms, or -1."""
        key = np.where((left < self.size) & (right < self.size), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ids[at], -1)

    def merge_words(self, words: list[str]) -> list[bytes]:
        """Encode distinct non-empty words by merge rounds."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        symbols = self.symbol[codes]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pair = np.full(len(symbols), -1)
        inner = np.flatnonzero(word[1:] == word[:-1])
        pair[inner] = self._merged(symbols[inner], symbols[inner + 1])
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            rank = np.where(pair >= 0, self.rank[pair], NEVER)
            best = np.repeat(np.minimum.reduceat(rank, starts), lengths)
            ended = best == NEVER
            if ended.any():
                done.append((word[ended], symbols[ended]))
                going = ~ended
                symbols, word, pair, rank, best = (x[going] for x in (symbols, word, pair, rank, best))
                if not len(symbols):
                    break
            hits = np.flatnonzero(rank == best)
            run_start = np.r_[True, hits[1:] != hits[:-1] + 1]
            place = np.arange(len(hits))
            run = place - np.maximum.accumulate(np.where(run_start, place, 0))
            leading = np.r_[True, word[hits[1:]] != word[hits[:-1]]]
            alone = np.maximum.reduceat(self.hasty[pair[hits]], np.flatnonzero(leading))[np.cumsum(leading) - 1]
            hits = hits[leading | ((run % 2 == 0) & ~alone)]
            symbols[hits] = pair[hits]
            kept = np.ones(len(symbols), bool)
            kept[hits + 1] = False
            at = (np.cumsum(kept) - 1)[hits]
            symbols, word, pair = symbols[kept], word[kept], pair[kept]
            for changed in (at, at[at > 0] - 1):
                follows = np.minimum(changed + 1, len(symbols) - 1)
                inside = (changed + 1 < len(symbols)) & (word[follows] == word[changed])
                pair[changed] = np.where(inside, self._merged(symbols[changed], symbols[follows]), -1)
        word, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return self._ids(word[order], symbols[order], len(words))

    def _ids(self, word: np.ndarray, symbols: np.ndarray, words: int) -> list[bytes]:
        code = symbols - self.size
        counts = np.where(code < 0, 1, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        starts = np.cumsum(counts) - counts
        out = np.repeat(symbols, counts)
        for c in np.unique(code[code >= 0]):
            for i, byte in enumerate(chr(c).encode()):
                out[starts[code == c] + i] = self.first_byte + byte
        data = out.astype("<u4").tobytes()
        ends = np.cumsum(np.bincount(word, counts, words)).astype(np.int64) * 4
        return [data[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, without begin and end."""
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        split = [self._unit.findall(self.processor.normalize(t)) for t in texts]
        new = [w for w in set().union(*split) if w not in self._known]
        if new:
            self._known.update(zip(new, self.merge_words(new)))
        return [b"".join(map(self._known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        return self.processor.decode(np.frombuffer(ids, "<u4").tolist())


@lru_cache(maxsize=1)
def piece_encoder(model_path: str) -> PieceEncoder:
    """The worker's encoder of a model file, kept between tasks."""
    return PieceEncoder(model_path)


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Ids and decoded text of every document of ``docs`` (doc_id, text).

    Returns doc_id, ids (little-endian unsigned 32-bit, with begin and end ids) and
    decoded. A null text counts as empty: begin and end only. Repeated rows and
    missing ids are kept; other columns are ignored.
    """
    prepare(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_encoder(model_path)
        begin, end = (np.array([i], "<u4").tobytes() for i in (model.processor.bos_id(), model.processor.eos_id()))
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for a, b in text_chunks(texts):
                ids = [begin + e + end for e in model.encode(texts[a:b])]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id")[a:b], pa.array(ids, pa.binary()),
                    pa.array([model.decode(i) for i in ids], pa.string()),
                ], names=["doc_id", "ids", "decoded"])

    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_column(docs))
            .mapInArrow(run, "doc_id long, ids binary, decoded string"))
