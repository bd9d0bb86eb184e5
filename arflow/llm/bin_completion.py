"""Packing a histogram of sizes into the fewest bins by bin completion.

Only how many pieces there are of each size matters, so the search works on at
most ``capacity`` counts, however many pieces stand behind them. It starts from
a best-fit packing. A branch takes the largest size left and a filling of the
rest of its bin; fillings whose sizes all fit into those of another filling are
dominated and never tried (Martello and Toth, 1990; Korf, 2003). A branch ends
when the waste so far, with that of pieces too large to be joined by any other,
leaves no room for a packing better than the best one known.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np

Filling = tuple[int, ...]
Packing = list[tuple[Filling, int]]

#: Branches of the search that are held with all they need, about 100 kB each; the search may be thousands deep.
OPEN = 32


def _times(filling: Filling, counts: dict[int, int]) -> int:
    """How often a filling can be repeated."""
    return min(counts[size] // k for size, k in Counter(filling).items())


def _take(filling: Filling, times: int, counts: dict[int, int]) -> dict[int, int]:
    """The counts left, in falling order of size."""
    left = dict(counts)
    for size, k in Counter(filling).items():
        left[size] -= k * times
        if not left[size]:
            del left[size]
    return left


def best_fit(counts: dict[int, int], capacity: int) -> Packing:
    """Fill each bin with the largest size that fits, again and again."""
    left = {s: counts[s] for s in sorted(counts, reverse=True) if counts[s]}
    packing = []
    while left:
        room, filling = capacity, []
        for size, count in left.items():
            k = min(count, room // size)
            filling += [size] * k
            room -= k * size
        times = _times(tuple(filling), left)
        packing.append((tuple(filling), times))
        left = _take(tuple(filling), times, left)
    return packing


def _fits_into(small: Filling, large: Filling) -> bool:
    """Whether best fit puts the sizes of ``small`` into the sizes of ``large`` as bins."""
    rooms = sorted(large)
    for size in small:
        i = bisect_left(rooms, size)
        if i == len(rooms):
            return False
        insort(rooms, rooms.pop(i) - size)
    return True


def undominated_fillings(counts: dict[int, int], room: int, width: int = 256) -> Iterator[Filling]:
    """Fillings of ``room`` that no other one dominates, least waste first.

    One piece that fills the room dominates everything. Else the first pieces are
    chosen freely, as many as keep the choices near ``width``, and the largest
    that still fit follow, since smaller ones in their place are dominated.
    """
    if room in counts or not counts or room < min(counts):
        yield (room,) if room in counts else ()
        return
    sizes = sorted(counts)
    free = max(1, int(math.log(width) / math.log(len(sizes) + 1)))

    def extend(filling: Filling, rest: int, end: int) -> Iterator[Filling]:
        end = bisect_right(sizes, rest, 0, end)
        if len(filling) < free and end:
            for i in range(end, 0, -1):
                size = sizes[i - 1]
                if filling.count(size) < counts[size]:
                    yield from extend((*filling, size), rest - size, i)
            return
        tail: list[int] = []
        while end:
            size = sizes[end - 1]
            k = min(counts[size] - filling.count(size), rest // size)
            tail += [size] * k
            rest -= k * size
            end = bisect_right(sizes, rest, 0, end - 1)
        yield (*filling, *tail)

    kept: list[Filling] = []
    for filling in sorted(set(extend((), room, len(sizes))), key=lambda f: (-sum(f), len(f), f)):
        if not any(_fits_into(filling, other) for other in kept[:64]):
            kept.append(filling)
            yield filling


def fewest_bins(counts: dict[int, int], capacity: int) -> int:
    """A lower bound: pieces over half a bin never share one; for each limit, the rest must fit beside them."""
    sizes = np.array(sorted(counts), dtype=np.int64)
    many = np.array([counts[s] for s in sizes.tolist()], dtype=np.int64)
    best = 0
    for limit in {0, *(s for s in counts if 2 * s <= capacity)}:
        alone = sizes > capacity - limit
        half = ~alone & (2 * sizes > capacity)
        room = int((many * (capacity - sizes))[half].sum())
        rest = int((many * sizes)[(sizes >= limit) & (2 * sizes <= capacity)].sum())
        best = max(best, int(many[alone | half].sum()) + max(0, -(-(rest - room) // capacity)))
    return best


def _left_after(packing: Packing, counts: dict[int, int]) -> dict[int, int]:
    """What ``packing`` leaves of ``counts``, in the same order."""
    used: Counter[int] = Counter()
    for filling, times in packing:
        for size in filling:
            used[size] += times
    return {size: n - used[size] for size, n in counts.items() if n > used[size]}


class _Branch:
    """A place in the search: the waste before it, the sizes left and the fillings not yet tried.

    A closed branch keeps only how many fillings it has tried, and goes on from there when opened again.
    """

    def __init__(self, waste: int) -> None:
        self.waste, self.tried = waste, 0
        self.left: dict[int, int] = {}
        self.fillings: Iterator[Filling] | None = None

    def open(self, left: dict[int, int], capacity: int) -> None:
        largest = next(iter(left))
        fillings = undominated_fillings(_take((largest,), 1, left), capacity - largest)
        self.left, self.fillings = left, islice(fillings, self.tried, None)

    def close(self) -> None:
        self.left, self.fillings = {}, None


def pack_sizes(counts: dict[int, int], capacity: int, effort: int = 40_000) -> Packing:
    """A packing of ``counts`` (size: how many pieces; sizes 1 to ``capacity``).

    Returns fillings with how often each is used. The search stops at a packing
    that the lower bound proves best, or after trying ``effort`` pieces in
    fillings with the best one found; every piece is packed in either case.
    """
    best = best_fit(counts, capacity)
    bins = sum(times for _, times in best)
    total, bound = sum(s * n for s, n in counts.items()), fewest_bins(counts, capacity)
    start = {s: counts[s] for s in sorted(counts, reverse=True) if counts[s]}
    path: Packing = []
    branches = [_Branch(0)] if bins > bound else []
    while branches and bins > bound and effort > 0:
        branch = branches[-1]
        del path[len(branches) - 1:]
        if branch.fillings is None:
            branch.open(_left_after(path, start), capacity)
        filling = next(branch.fillings, None)
        if filling is None:
            branches.pop()
            continue
        branch.tried += 1
        whole = (next(iter(branch.left)), *filling)
        effort -= len(whole)
        times = _times(whole, branch.left)
        after = _take(whole, times, branch.left)
        now = branch.waste + times * (capacity - sum(whole))
        smallest = next(reversed(after), 0)
        lonely = sum(n * (capacity - s) for s, n in after.items() if s + smallest > capacity)
        if now + lonely > (bins - 1) * capacity - total:
            continue
        path.append((whole, times))
        if after:
            branches.append(_Branch(now))
            branches[-1].open(after, capacity)
            if len(branches) > OPEN:
                branches[-OPEN - 1].close()
        else:
            best = list(path)
            bins = sum(n for _, n in best)
    return best
