"""Which lengths to put together so that as few sequences as possible hold a given number of items of each length.

This is the configuration linear program of bin packing: a configuration is a multiset of lengths that fits one
sequence, and it may be used any number of times. Only the histogram of lengths matters, so the work doesn't grow with
the number of items.

The program is solved by multiplicative weights. Each length has a weight that falls by a factor with each share of its
items that configurations supply. A knapsack over the capacity prices configurations: the best are the fullest, and among
these the ones whose lengths weigh most. Each is used until it has supplied a share of its scarcest length. To round the
solution, sequences that are not full and those of the shortest items are taken apart and packed again, longest first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEARNING = 3.0  # how fast a length's weight falls
LONG_FIRST = 20.0  # how much more long items weigh at the start; they are the hardest to place later
MOST_AT_ONCE = 0.3  # share of a length's items that one configuration may supply
PRICED = 64  # configurations between two knapsacks
REPACKED = (0.5, 0.7, 0.9)  # shares of the sequences that rounding tries to pack again


@dataclass
class Configuration:
    """What a sequence holds: items of some lengths, given by their places in the histogram, and how many sequences are like this."""

    copies: int
    places: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, copies: int, one: np.ndarray) -> Configuration:
        places = np.flatnonzero(one)
        return cls(copies, places, one[places])

    def filled(self, lengths: np.ndarray) -> int:
        return int(self.items @ lengths[self.places])

    def members(self, lengths: np.ndarray) -> np.ndarray:
        """The length of every item, the longest first."""
        return np.repeat(lengths[self.places], self.items)[::-1]


def fullest(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """For each room up to ``capacity``, the most of it that any number of items of the given (ascending) lengths can fill."""
    filled = np.zeros(capacity + 1, dtype=np.int64)
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        some = lengths[:fits[room]]
        filled[room] = (filled[room - some] + some).max()
    return filled


def solve(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Configuration]:
    """Configurations that supply all items."""
    left = counts.copy()
    log_weight = LONG_FIRST * np.log(lengths / capacity)
    found: list[Configuration] = []
    while left.any():
        if len(found) % PRICED == 0:
            priced = left > 0
            filled = fullest(lengths[priced], capacity)
        one = np.zeros(len(lengths), dtype=np.int64)
        room = capacity
        while fit := int(np.searchsorted(lengths, room, side="right")):
            worth = np.where(left[:fit] > one[:fit], filled[room - lengths[:fit]] + lengths[:fit], -1)
            best = worth.max()
            if best < 0:
                break
            choice = int(np.where(worth == best, log_weight[:fit], -np.inf).argmax())
            one[choice] += 1
            room -= int(lengths[choice])
        used = one > 0
        share = np.maximum(counts[used] * MOST_AT_ONCE, 1) / one[used]
        copies = min(max(1, int(share.min())), int((left[used] // one[used]).min()))
        left -= copies * one
        log_weight -= LEARNING * copies * one / counts
        found.append(Configuration.of(copies, one))
    return found


def longest_first(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Configuration]:
    """Fill one sequence after another with the longest item left that fits; sequences that come out alike count as one."""
    left = counts.copy()
    found = []
    while left.any():
        one = np.zeros(len(lengths), dtype=np.int64)
        room = capacity
        there = np.flatnonzero(left)
        while fit := int(np.searchsorted(lengths[there], room, side="right")):
            k = there[fit - 1]
            one[k] = min(int(left[k]), room // int(lengths[k]))
            room -= int(one[k] * lengths[k])
            there = there[:fit - 1]
        used = one > 0
        copies = int((left[used] // one[used]).min())
        left -= copies * one
        found.append(Configuration.of(copies, one))
    return found


def _rounded(solution: list[Configuration], share: float, lengths: np.ndarray, capacity: int) -> list[Configuration]:
    """Take apart what is not full and the first ``share`` of all sequences, and pack their items again."""
    again = np.zeros(len(lengths), dtype=np.int64)
    quota = int(share * sum(one.copies for one in solution)) + 1
    kept = []
    for one in solution:
        apart = min(one.copies, quota) if one.filled(lengths) == capacity else one.copies
        quota = max(0, quota - apart)
        again[one.places] += apart * one.items
        if one.copies > apart:
            kept.append(Configuration(one.copies - apart, one.places, one.items))
    return kept + longest_first(lengths, again, capacity)


def pack_histogram(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Configuration]:
    """Configurations that hold exactly ``counts`` items of each of the ``lengths``, which are distinct, ascending and above 0."""
    solution = solve(lengths, counts, capacity)
    solution.sort(key=lambda one: (one.filled(lengths) == capacity, -int(one.items.sum())))
    return min((_rounded(solution, share, lengths, capacity) for share in REPACKED), key=lambda found: sum(one.copies for one in found))
