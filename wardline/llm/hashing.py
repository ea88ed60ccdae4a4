"""Vectorised 64-bit hashes of the words and shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

ASCII_SPACE = bytes([9, 10, 11, 12, 13, 32])
ASCII_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Bytes of text hashed in one step; bounds the working memory of a task.
BLOCK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on every other."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_of(base: int, n: int) -> np.ndarray:
    if len(_powers[base]) < n:
        factors = np.full(n + n // 4, base, np.uint64)
        factors[0] = 1
        _powers[base] = np.cumprod(factors)
    return _powers[base][:n]


def byte_table(separators: bytes) -> bytes:
    """Translation that lower-cases A-Z and turns every separator into a space."""
    return bytes(32 if b in separators else b + 32 if 65 <= b <= 90 else b for b in range(256))


WORDS_BY_SPACE = byte_table(ASCII_SPACE)
WORDS_BY_PUNCTUATION = byte_table(ASCII_SPACE + ASCII_PUNCTUATION)


def word_hashes(texts: Sequence[str | None], table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text.

    Returns the hashes of all words in text order, and for each text the index
    of its first word, followed by the number of words. A word's hash depends
    on its bytes alone; a null text has no words.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" ".join(encoded).translate(table) + b" ", np.uint8)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1
    inside = np.empty(len(data) + 1, np.int8)
    inside[0] = 0
    np.not_equal(data, 32, out=inside[1:].view(bool))
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=prefix[1:])
    hashes = mix((prefix[ends] - prefix[starts]) * _powers_of(_BASE_INVERSE, len(data))[starts])
    first = np.searchsorted(starts, np.concatenate([[0], np.cumsum(sizes)]))
    return hashes, first


def shingle_hashes(words: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``length`` words that lies within one text.

    Returns the hashes and, for each text, the index of its first shingle,
    followed by their number. Texts with fewer words have no shingle.
    """
    counts = np.maximum(np.diff(first) - length + 1, 0)
    firsts = np.concatenate([[0], np.cumsum(counts)])
    if not firsts[-1]:
        return np.zeros(0, np.uint64), firsts
    at = np.arange(firsts[-1]) + np.repeat(first[:-1] - firsts[:-1], counts)
    combined = np.zeros(len(at), np.uint64)
    for k in range(length):
        combined = combined * np.uint64(_BASE) + words[at + k]
    return mix(combined), firsts


def blocks(texts: Sequence[str | None], limit: int = BLOCK_BYTES, each: int = 1) -> Iterator[slice]:
    """Cut a batch into runs of texts of at most ``limit`` characters, or of one longer text.

    ``each`` is added to the length of every text, which bounds the texts of a run.
    """
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "") + each
        if i > start and size + length > limit:
            yield slice(start, i)
            start, size = i, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts))
