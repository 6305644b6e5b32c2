"""A log-frequency Bloom filter: approximate counts of many keys in a few bits each.

A key's count is cut to a level on a logarithmic scale, and the key is entered once for each level up to its own. To
read it back, levels are probed upwards until one is missing. A stored key never reads too low; a foreign key reads
above zero with a chance of about one in two thousand.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from lotwise.llm.words import mixed

BITS_PER_ENTRY = 16
PROBES = 8


def _bits(keys: np.ndarray, level: int, probe: int) -> np.ndarray:
    return mixed(keys + np.uint64((level * PROBES + probe + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


def build_segment(keys: np.ndarray, levels: np.ndarray) -> bytes:
    """The filter of some keys as a whole number of 8-byte words, in proportion to their levels."""
    words = int(levels.sum()) * BITS_PER_ENTRY // 64 + 1
    bits = np.zeros(words * 64, dtype=bool)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        for probe in range(PROBES):
            bits[_bits(keys, level, probe) % np.uint64(len(bits))] = True
    return np.packbits(bits).tobytes()


@dataclass
class FrequencyFilter:
    data: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, levels: np.ndarray) -> FrequencyFilter:
        """The filter of distinct keys with levels from 1."""
        return cls(np.frombuffer(build_segment(keys, levels), dtype=np.uint8))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key; 0 if it is absent."""
        keys = keys.astype(np.uint64)
        size = np.uint64(8 * len(self.data))
        found = np.zeros(len(keys), dtype=np.int64)
        left = np.arange(len(keys))
        level = 0
        while len(left):
            level += 1
            for probe in range(PROBES):
                at = _bits(keys[left], level, probe) % size
                left = left[(self.data[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 == 1]
            found[left] = level
        return found
