"""Words of whole texts and their hashes, for tasks in Python."""

from __future__ import annotations

import re

import numpy as np
import xxhash

#: A-Z in lower case; every ASCII character but digits and letters a space.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
SPACED = re.compile(rb"[^\x20\x09-\x0D]+")


def spaced_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The runs of characters other than space and ASCII 9 to 13."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return (data.translate(LOWER) if lower else data).split()


def plain_words(text: str | None) -> list[bytes]:
    """The lower-cased runs of ASCII letters, digits and other characters
    from U+0080 on."""
    return (text or "").encode("utf-8", "surrogatepass").translate(NORMAL).split()


class WordHashes(dict):
    """64-bit hashes of words, kept for the next texts of the task."""

    most = 400_000

    def __missing__(self, word: bytes) -> int:
        h = self[word] = xxhash.xxh3_64_intdigest(word)
        return h

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.most:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A second hash of hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each n consecutive items, by doubling: the hash of a window is
    made of those of two shorter ones that cover it."""
    h, length = hashes, 1
    while length < n:
        step = min(length, n - length)
        h = mixed(h[:-step] * np.uint64(0x9E3779B97F4A7C15) + h[step:]) if len(h) > step else h[:0]
        length += step
    return h
