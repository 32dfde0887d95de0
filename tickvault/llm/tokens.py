"""Whole-text encoding with a public tokenizer file, sped up by a word cache.

Encoding a text is the same as encoding its chunks one by one when the
tokenizer never joins characters across the cuts.  Most chunks repeat, so each
Python worker keeps the ids of the chunks it has met.  The cache has a fixed
size and changes nothing but the time taken.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

# White space as the tokenizers' own patterns see it.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
CACHED_CHUNKS = 400_000
LONGEST_CACHED = 48


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class RecentlyUsed(dict):
    """A map that makes missing values and holds two generations of them.

    When the young generation is full it becomes the old one and the former old
    one goes, so memory stays bounded and frequent keys stay cached.
    """

    def __init__(self, make, limit: int = CACHED_CHUNKS, longest: int = LONGEST_CACHED):
        super().__init__()
        self.make, self.limit, self.longest, self.old = make, limit, longest, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.old = dict(self)
                self.clear()
            self[key] = value
        return value


def _load(path: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # a control token's name in a text is plain text
    return tokenizer


class WordEncoder:
    """Ids of whole texts for tokenizers that fold ASCII case and drop white
    space, as little-endian unsigned 32-bit integers.

    As in the library's default call, the exact name of a control token in a text
    becomes that token."""

    def __init__(self, path: str):
        self.tokenizer = _load(path)
        controls = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items() if t.special}
        self.controls = {name: np.array([i], "<u4").tobytes() for name, i in controls.items()}
        self.control = re.compile("|".join(map(re.escape, sorted(controls, key=len, reverse=True))) or "(?!)")
        self.words = RecentlyUsed(self._encode)

    def _encode(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        # A closing stop or comma after a Latin letter is a token of its own.
        if len(text) > 1 and text[-1] in ".," and text[-2] < "\u0250" and text[-2].isalpha():
            return self.words[word[:-1]] + self.words[word[-1:]]
        if text.isascii() and text.isalpha():
            return np.array([t.id for t in self.tokenizer.model.tokenize(text)], "<u4").tobytes()
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _plain(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.encode("utf-8").lower().split()))

    def encode(self, text: str | None) -> bytes:
        text, ids, end = text or "", [], 0
        for name in self.control.finditer(text):
            ids += self._plain(text[end : name.start()]), self.controls[name.group()]
            end = name.end()
        return b"".join([*ids, self._plain(text[end:])])


class SpanEncoder:
    """Character spans of a whole text's tokens for byte-level tokenizers whose
    tokens may take one leading space."""

    def __init__(self, path: str):
        self.tokenizer = _load(path)
        self.chunks = RecentlyUsed(self._encode)

    def _encode(self, chunk: str) -> bytes:
        return np.array(self.tokenizer.encode(chunk, add_special_tokens=False).offsets, "<i4").tobytes()

    def spans(self, text: str | None) -> np.ndarray:
        """An array of (start, end) rows in code points, in token order."""
        chunks = SPACED_CHUNK.findall(text or "")
        if not chunks:
            return np.zeros((0, 2), np.int64)
        found = list(map(self.chunks.__getitem__, chunks))
        spans = np.frombuffer(b"".join(found), "<i4").reshape(-1, 2).astype(np.int64)
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        tokens = np.fromiter(map(len, found), np.int64, len(chunks)) // 8
        return spans + np.repeat(np.cumsum(lengths) - lengths, tokens)[:, None]


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder, kept between tasks together with its cache."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def span_encoder(path: str) -> SpanEncoder:
    return SpanEncoder(path)


def release_encoders() -> None:
    """Free encoders that earlier jobs left in this worker, for jobs that need
    the memory themselves."""
    word_encoder.cache_clear()
    span_encoder.cache_clear()
