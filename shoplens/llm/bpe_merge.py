"""Byte-pair merging of many words at once, on flat numpy arrays.

A :class:`MergeTable` is read from a tokenizer file. :meth:`MergeTable.merge` lays
the symbols of all given words end to end in one array and works in rounds: in each
round every word finds its lowest-ranked neighbouring pair by binary search over the
sorted pair keys and merges all occurrences of it. Words without a mergeable pair
leave the array, so later rounds touch only what is left.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the code points
    from 256 upwards, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in plain}
    letters |= {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in letters)}
    return [letters[b] for b in range(256)]


def load_tokenizer(path: str) -> dict:
    """The parsed tokenizer file."""
    with open(path, encoding="utf-8") as f:
        return json.load(f)


class MergeTable:
    """Pair ranks and byte symbols of one byte-level BPE vocabulary."""

    def __init__(self, model: dict) -> None:
        vocab: dict[str, int] = model["vocab"]
        end = model.get("end_of_word_suffix") or ""
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.size = max(vocab.values()) + 1
        left = np.array([vocab[a] for a, _ in pairs], np.int64)
        right = np.array([vocab[b] for _, b in pairs], np.int64)
        order = np.argsort(left * self.size + right, kind="stable")
        self.keys = (left * self.size + right)[order]
        self.ranks = order.astype(np.int64)
        self.made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        letters = byte_letters()
        self.inner = np.array([vocab[c] for c in letters], np.int64)
        self.last = np.array([vocab[c + end] for c in letters], np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray, together: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, by binary search; the number of merges where there is none. One entry more than pairs."""
        ranks = np.full(left.size + 1, len(self.made))
        pair = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        found = np.flatnonzero((self.keys[at] == pair) & together)
        ranks[found] = self.ranks[at[found]]
        return ranks

    def merge(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all ``words`` end to end, and where each word's tokens start (one more entry than words)."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        ids = self.inner[data]
        word = np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        ids[ends] = self.last[data[ends]]
        rank = self._ranks(ids[:-1], ids[1:], word[:-1] == word[1:])
        done_ids, done_words = [], []
        while ids.size:
            first = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.r_[first, ids.size]))
            going = lowest < len(self.made)
            if not going.all():
                done_ids.append(ids[~going])
                done_words.append(word[~going])
                ids, word, rank, lowest = ids[going], word[going], rank[going], lowest[going]
            chosen = rank == lowest
            # In a run such as "aaaa" the pairs overlap: from its start, take every other one.
            again = np.flatnonzero(chosen[1:] & chosen[:-1])
            if again.size:
                position = np.arange(ids.size)
                run = np.maximum.accumulate(np.where(chosen & ~np.r_[False, chosen[:-1]], position, 0))
                chosen &= (position - run) % 2 == 0
            ids[chosen] = self.made[rank[chosen]]
            keep = np.r_[True, ~chosen[:-1]][: ids.size]
            ids, word, rank, chosen = ids[keep], word[keep], rank[keep], chosen[keep]
            # Only the pairs that hold a new symbol have a new rank.
            new = np.flatnonzero(chosen | np.r_[chosen[1:], False])
            after = np.minimum(new + 1, ids.size - 1)
            rank[new] = self._ranks(ids[new], ids[after], (word[new] == word[after]) & (after > new))[: new.size]
        all_ids, all_words = (np.concatenate([*x, np.zeros(0, np.int64)]) for x in (done_ids, done_words))
        order = np.argsort(all_words, kind="stable")
        bounds = np.searchsorted(all_words[order], np.arange(len(words) + 1))
        return all_ids[order], bounds
