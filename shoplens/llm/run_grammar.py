"""A run-length grammar of one sequence, made by recompression, and how far two places in it agree.

Compression alternates between two steps. First, neighbouring equal symbols become one
block: a symbol and how often it stands there. Then symbols are dealt to a left and a right
side by a bit of their hash, and each left block followed by a right one becomes a pair, a
symbol of the next level. What a stretch turns into depends on little more than the stretch
itself, so equal stretches become equal symbols but for a few at their ends. That makes long
agreements cheap to measure: compare a few symbols, climb a level while both places start a
symbol there, and step down again where they differ.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

#: Compression ends at so few blocks; comparing them one by one costs no more than another level.
FEW_BLOCKS = 16


@dataclass(frozen=True)
class Level:
    """The blocks of one level from left to right.

    ``symbol`` and ``times`` make up a block, each of whose symbols covers ``width`` places.
    ``parent`` is the block above that holds this one, as its ``copy``-th symbol, and
    ``opens`` tells whether that symbol starts here. ``child`` is the first block below.
    """

    symbol: np.ndarray
    times: np.ndarray
    width: np.ndarray
    child: np.ndarray | None = None
    parent: np.ndarray | None = None
    copy: np.ndarray | None = None
    opens: np.ndarray | None = None


def _blocks(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each block of equal ``symbols`` starts, and for each symbol its block and its place there."""
    starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    block = np.repeat(np.arange(starts.size), np.diff(np.r_[starts, symbols.size]))
    return starts, block, np.arange(symbols.size) - starts[block]


def _named(*columns: np.ndarray) -> np.ndarray:
    """A number for each row, the same for equal rows only."""
    names = columns[0]
    for column in columns[1:]:
        names = pd.factorize(names.astype(np.int64) << 32 | column)[0]
    return names


def _sides(names: np.ndarray, level: int) -> np.ndarray:
    """A bit of each name's hash, another one on every level."""
    mixed = (names.astype(np.uint64) + np.uint64(level + 1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(63)).astype(bool)


class RunGrammar:
    """The grammar of ``sequence``, whole numbers from 0 to 2**31 - 1, of which the first and the last stand nowhere else."""

    def __init__(self, sequence: np.ndarray) -> None:
        starts, self._block, self._copy = _blocks(sequence)
        times = np.diff(np.r_[starts, sequence.size])
        self._levels = [Level(sequence[starts], times, np.ones(starts.size, np.int64))]
        while (low := self._levels[-1]).symbol.size > FEW_BLOCKS:
            names = _named(low.symbol, low.times)
            right = _sides(names, len(self._levels))
            # Either side may come first; the order that joins more blocks does.
            joined = max(~right[:-1] & right[1:], right[:-1] & ~right[1:], key=np.count_nonzero)
            first = np.flatnonzero(np.r_[True, ~joined])  # the first block of each new symbol
            second = np.r_[joined, False][first]
            partner = np.where(second, names[np.minimum(first + 1, names.size - 1)] + 1, 0)
            symbols = _named(names[first], partner)
            whole = low.times * low.width
            widths = whole[first] + np.where(second, whole[np.minimum(first + 1, names.size - 1)], 0)
            starts, block, copy = _blocks(symbols)
            above = np.cumsum(np.r_[True, ~joined]) - 1
            self._levels[-1] = Level(low.symbol, low.times, low.width, low.child, block[above], copy[above], np.r_[True, ~joined])
            self._levels.append(Level(symbols[starts], np.diff(np.r_[starts, symbols.size]), widths[starts], first[starts]))

    def reversed(self) -> RunGrammar:
        """The grammar of the same sequence read from right to left."""
        turned = object.__new__(RunGrammar)
        turned._block = self._levels[0].symbol.size - 1 - self._block[::-1]
        turned._copy = (self._levels[0].times[self._block] - 1 - self._copy)[::-1]
        turned._levels = []
        for i, level in enumerate(self._levels):
            child = parent = copy = opens = None
            if i:
                low = self._levels[i - 1]
                # The last block below each of these, which comes first when read backwards.
                last = np.r_[level.child[1:], low.symbol.size] - 1
                child = low.symbol.size - 1 - last[::-1]
            if level.parent is not None:
                up = self._levels[i + 1]
                parent = up.symbol.size - 1 - level.parent[::-1]
                copy = (up.times[level.parent] - 1 - level.copy)[::-1]
                opens = np.r_[level.opens[1:], True][::-1]
            turned._levels.append(Level(level.symbol[::-1], level.times[::-1], level.width[::-1], child, parent, copy, opens))
        return turned

    def agreement(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many values from there on are the same."""
        found = np.zeros(a.size, np.int64)
        block = np.stack([self._block[a], self._block[b]])
        copy = np.stack([self._copy[a], self._copy[b]])
        climbing, top = np.arange(a.size), np.zeros(a.size, np.int64)
        for height, level in enumerate(self._levels[:-1]):
            moving = climbing
            while moving.size:
                # A place that does not start a symbol above steps past its block, if both hold the same.
                at, done = block[:, moving], copy[:, moving]
                moving = moving[~(level.opens[at] & (done == 0)).all(axis=0)]
                moving = moving[self._step(level, moving, block, copy, found)]
            at, done = block[:, climbing], copy[:, climbing]
            ready = (level.opens[at] & (done == 0)).all(axis=0) & (level.symbol[at[0]] == level.symbol[at[1]])
            top[climbing] = height
            climbing = climbing[ready]
            if not climbing.size:
                break
            at = block[:, climbing]
            block[:, climbing], copy[:, climbing] = level.parent[at], level.copy[at]
            top[climbing] = height + 1
        for height in range(int(top.max(initial=0)), -1, -1):
            level = self._levels[height]
            here = moving = np.flatnonzero(top >= height)
            while moving.size:
                moving = moving[self._step(level, moving, block, copy, found)]
            if height:
                at = block[:, here]
                # Each symbol of a block starts with its first child; a block's copies have one or two.
                per_copy = self._children(height)[at]
                block[:, here] = level.child[at] + per_copy * copy[:, here]
                copy[:, here] = 0
        return found

    def _children(self, height: int) -> np.ndarray:
        level, low = self._levels[height], self._levels[height - 1]
        return np.diff(np.r_[level.child, low.symbol.size]) // level.times

    @staticmethod
    def _step(level: Level, moving: np.ndarray, block: np.ndarray, copy: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Move the places ``moving`` past what both have in common in their blocks; tell which ones moved."""
        at, done = block[:, moving], copy[:, moving]
        same = level.symbol[at[0]] == level.symbol[at[1]]
        moving, at, done = moving[same], at[:, same], done[:, same]
        left = level.times[at] - done
        shared = left.min(axis=0)
        found[moving] += shared * level.width[at[0]]
        over = left == shared
        block[:, moving], copy[:, moving] = at + over, np.where(over, 0, done + shared)
        return same
