"""A compressed set of positions that finds its k-th member without being unpacked.

Positions are kept in containers of 65,536.  Each container takes the smallest of
three forms: a sorted array of its members, a bitmap, or runs of neighbours.
Counts of the members before each container lead to the right one, and a search
inside it returns the position.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SPAN = 1 << 16


@dataclass
class ArrayContainer:
    """Few members: each one's offset."""

    members: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        return self.members[ranks].astype(np.int64)


@dataclass
class BitmapContainer:
    """Many scattered members: a bit for each offset, and the members up to each word's end."""

    words: np.ndarray
    totals: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        word = np.searchsorted(self.totals, ranks, "right")
        left = ranks - np.where(word > 0, self.totals[word - 1], 0)
        bits = np.unpackbits(self.words[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return word * 64 + np.argmax(np.cumsum(bits, axis=1, dtype=np.int64) > left[:, None], axis=1)


@dataclass
class RunContainer:
    """Members side by side: each run's first offset, and the members up to its end."""

    starts: np.ndarray
    totals: np.ndarray

    def select(self, ranks: np.ndarray) -> np.ndarray:
        run = np.searchsorted(self.totals, ranks, "right")
        return self.starts[run].astype(np.int64) + ranks - np.where(run > 0, self.totals[run - 1], 0)


def container_of(inside: np.ndarray):
    """The smallest container of the offsets where ``inside`` is true."""
    count = int(np.count_nonzero(inside))
    changes = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    runs = len(changes) // 2
    if 4 * runs < min(2 * count, SPAN // 8):
        starts, ends = changes[::2], changes[1::2]
        return RunContainer(starts.astype(np.uint16), np.cumsum(ends - starts))
    if 2 * count <= SPAN // 8:
        return ArrayContainer(np.flatnonzero(inside).astype(np.uint16))
    bits = np.zeros(SPAN // 8, np.uint8)
    packed = np.packbits(inside, bitorder="little")
    bits[:len(packed)] = packed
    words = bits.view(np.uint64)
    return BitmapContainer(words, np.cumsum(np.bitwise_count(words), dtype=np.int64))


class BoundarySet:
    """The positions where ``inside`` is true."""

    def __init__(self, inside: np.ndarray):
        parts = [inside[low:low + SPAN] for low in range(0, len(inside), SPAN)]
        self.containers = [container_of(part) for part in parts]
        self.before = np.zeros(len(parts) + 1, np.int64)
        np.cumsum([np.count_nonzero(part) for part in parts], out=self.before[1:])

    def __len__(self) -> int:
        return int(self.before[-1])

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """The position of each rank, counted from 0."""
        found = np.empty(len(ranks), np.int64)
        place = np.searchsorted(self.before, ranks, "right") - 1
        for k in np.unique(place):
            at = place == k
            found[at] = k * SPAN + self.containers[k].select(ranks[at] - self.before[k])
        return found
