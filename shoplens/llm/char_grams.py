"""Hashed character n-grams and words of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np

#: No letter lies above this code point.
LAST_LETTER = 0x33480
#: Spaces between two texts, so that no n-gram spans both.
GAP = 8
SPACE = 32


@cache
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    letters = (ord(chr(i).lower()[0]) if chr(i).isalpha() else SPACE for i in range(LAST_LETTER))
    return np.fromiter(letters, np.uint32, LAST_LETTER)


class LetterRun:
    """Texts laid end to end: their letters in lower case, anything else a space.

    ``codes`` are the code points as given, ``letters`` the folded ones; text ``i`` is
    ``starts[i]`` to ``ends[i]``, with at least one space before and after it.
    """

    def __init__(self, texts: list[bytes | None]) -> None:
        plain = [(t or b"").decode("utf-8", "replace") for t in texts]
        lengths = np.fromiter(map(len, plain), np.int64, len(plain))
        gap = " " * GAP
        self.codes = np.frombuffer((gap + "".join(t + gap for t in plain)).encode("utf-32-le"), np.uint32)
        self.starts = GAP + np.cumsum(lengths + GAP) - lengths - GAP
        self.ends = self.starts + lengths
        self.letters = np.where(self.codes < LAST_LETTER, _folded()[np.minimum(self.codes, LAST_LETTER - 1)], SPACE)

    def grams(self, n: int, bits: int) -> np.ndarray:
        """The hash bin (of ``2**bits``) of the ``n`` letters from each place on; the last places have none."""
        letters = self.letters.astype(np.uint32)
        places = letters.size - GAP + 1
        mixed = np.full(places, n, np.uint32)
        for k in range(n):
            mixed = mixed * np.uint32(0x01000193) ^ letters[k : k + places]
        mixed ^= mixed >> np.uint32(15)
        return (mixed * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)).astype(np.int32)

    def words(self, prefix: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each word starts, and the hash bins (of ``2**bits``) of the word and of its first ``prefix`` letters."""
        edges = np.flatnonzero(np.diff(self.letters != SPACE)) + 1
        starts = edges[::2]
        if not starts.size:
            return starts, np.zeros((0, 2), np.int32)
        places = np.arange(self.letters.size) - np.repeat(np.r_[0, edges], np.diff(np.r_[0, edges, self.letters.size]))
        powers = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))
        with np.errstate(over="ignore"):
            summed = np.add.reduceat(self.letters.astype(np.uint64) * powers[places % 64], edges)[::2]
        whole = (summed >> np.uint64(64 - bits)).astype(np.int32)
        return starts, np.stack([whole, self.grams(prefix, bits)[starts]], axis=1)


def in_portions(texts: list[bytes | None], size: int = 1_000_000) -> Iterator[list[bytes | None]]:
    """Runs of whole texts with about ``size`` bytes together; a longer text comes alone."""
    portion, total = [], 0
    for text in texts:
        if portion and total + len(text or b"") > size:
            yield portion
            portion, total = [], 0
        portion.append(text)
        total += len(text or b"")
    if portion:
        yield portion
