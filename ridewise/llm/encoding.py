"""Encoding of whole texts with a ``tokenizers`` file inside Spark tasks.

Corpus texts repeat their words, so a text is cut at single spaces between
non-space characters, where no token of these vocabularies can cross, and each
distinct word is encoded once per worker. The ids equal those of the uncut text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import numpy as np

#: Distinct words a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_WORDS = 400_000

_CUT = re.compile(r" (?<=\S )(?=\S)")


#: A token of its own in these vocabularies when it stands between spaces; tells new words apart that are encoded together.
MARK = "~"


class WordCachingEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, as the tokenizers library gives them."""

    def __init__(self, tokenizer_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self.vocab_size = self._tokenizer.get_vocab_size(with_added_tokens=True)
        mark = self._ids([f" {MARK}"])[0]
        if len(mark) != 1:
            raise ValueError(f"{tokenizer_path} has no token for {MARK}")
        self._mark = mark[0]
        self._first: dict[str, bytes] = {}
        self._later: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._first) + len(self._later) > REMEMBERED_WORDS:
            self._first.clear()
            self._later.clear()
        words = [_CUT.split(t) for t in texts]
        new = [w for w in {w[0] for w in words} if w not in self._first]
        self._first.update(zip(new, (array("I", ids).tobytes() for ids in self._ids(new))))
        rest = [w[1:] for w in words]
        self._learn([w for w in set().union(*rest) if w not in self._later])
        later = self._later.__getitem__
        return [self._first[w[0]] + b"".join(map(later, r)) for w, r in zip(words, rest)]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, new: list[str]) -> None:
        """Encode words that follow a space, many in one text: that takes half the time of one by one."""
        plain = [w for w in new if MARK not in w]
        for at in range(0, len(plain), 4096):
            part = plain[at:at + 4096]
            ids = np.array(self._ids([f" {f' {MARK} '.join(part)}"])[0], "<u4")
            data, start = ids.tobytes(), 0
            for word, end in zip(part, [*(np.flatnonzero(ids == self._mark) * 4).tolist(), len(data)], strict=True):
                self._later[word] = data[start:end]
                start = end + 4
        marked = [w for w in new if MARK in w]
        self._later.update(zip(marked, (array("I", ids).tobytes() for ids in self._ids([f" {w}" for w in marked]))))


@lru_cache(maxsize=2)
def encoder(tokenizer_path: str) -> WordCachingEncoder:
    """The worker's encoder of a tokenizer file, kept between tasks."""
    return WordCachingEncoder(tokenizer_path)


def text_chunks(texts: list[str | None], max_chars: int = 2_000_000):
    """Consecutive index ranges of ``texts`` holding about ``max_chars`` characters each; a longer text is alone."""
    start = size = 0
    for i, t in enumerate(texts):
        n = len(t) if t else 0
        if i > start and size + n > max_chars:
            yield start, i
            start, size = i, 0
        size += n
    if start < len(texts):
        yield start, len(texts)
