"""Longest common extensions of positions in one sequence, answered by a run-length grammar.

Recompression (Jeż) shrinks a sequence in rounds. One round replaces every block of
equal symbols by one new symbol; the next splits the symbols into left and right ones and
replaces every left symbol that a right one follows, together with it. What happens to a
symbol depends on its neighbours alone, so equal stretches are cut alike but for their
ends. Two positions are therefore compared in a few symbols a round: up the grammar until
two symbols differ, and down again to where the difference begins.

All queries are answered at once, each round with the same few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class _Round:
    """A sequence and how the next round cuts it into groups, each of which becomes one symbol."""

    symbols: np.ndarray
    starts: np.ndarray  # first place of every group
    group: np.ndarray  # group of every place
    blocks: bool  # groups are blocks of one symbol, not pairs


def _named(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.unique(first * (second.max() + 1) + second, return_inverse=True)[1]


class Grammar:
    """Grammar of a sequence of whole numbers from 0."""

    def __init__(self, sequence: np.ndarray) -> None:
        # An end that occurs nowhere else stops every comparison.
        symbols = np.append(sequence, sequence.max(initial=0) + 1).astype(np.int64)
        rng = np.random.default_rng(0)
        self.rounds: list[_Round] = []
        blocks = True
        while len(symbols) > 1:
            if blocks:
                begins = np.append(True, symbols[1:] != symbols[:-1])
            else:
                left = rng.random(symbols.max() + 1) < 0.5
                pairs = left[symbols[:-1]] & ~left[symbols[1:]]
                swapped = ~left[symbols[:-1]] & left[symbols[1:]]
                begins = np.append(True, ~(swapped if swapped.sum() > pairs.sum() else pairs))
            starts = np.flatnonzero(begins)
            self.rounds.append(_Round(symbols, starts, np.cumsum(begins) - 1, blocks))
            sizes = np.diff(np.append(starts, len(symbols)))
            second = sizes if blocks else np.where(sizes == 2, symbols[np.minimum(starts + 1, len(symbols) - 1)] + 1, 0)
            symbols = _named(symbols[starts], second)
            blocks = not blocks

    def extensions(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For every pair of different places, how many symbols from there on are equal."""
        a, b = i.copy(), j.copy()
        top = np.zeros(len(a), np.int64)
        active = np.arange(len(a))
        for level, r in enumerate(self.rounds):
            x, y = a[active], b[active]
            apart = (r.starts[r.group[x]] != x) | (r.starts[r.group[y]] != y)
            alike = apart & (r.symbols[x] == r.symbols[y])
            step = np.where(alike, self._common(r, x, y), 0)
            x, y = x + step, y + step
            top[active] = level
            a[active], b[active] = x, y
            # Equal symbols bring both to a group's start, unless one block of them is longer.
            up = ~apart | (alike & (r.starts[r.group[x]] == x) & (r.starts[r.group[y]] == y))
            active = active[up]
            if not len(active):
                break
            a[active], b[active] = r.group[a[active]], r.group[b[active]]
        for level in range(int(top.max(initial=0)), 0, -1):
            r, here = self.rounds[level - 1], np.flatnonzero(top >= level)
            x, y = r.starts[a[here]], r.starts[b[here]]
            step = np.where(r.symbols[x] == r.symbols[y], self._common(r, x, y), 0)
            a[here], b[here] = x + step, y + step
        return a - i

    @staticmethod
    def _common(r: _Round, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many places two equal symbols can move on: to the end of the shorter block, or by one."""
        if not r.blocks:
            return np.ones(len(x), np.int64)
        ends = np.append(r.starts[1:], len(r.symbols))
        return np.minimum(ends[r.group[x]] - x, ends[r.group[y]] - y)
