"""Binary fuse filters: static, compact sets of 64-bit keys without false negatives.

After Graf and Lemire, "Binary Fuse Filters". Each key owns one slot in each of three
neighbouring segments; the three 16-bit slots combine to the key's fingerprint. Building
removes keys that are alone in a slot, layer by layer, and fills the slots in reverse.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from lapwise.llm.word_hash import mix


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    slots: np.ndarray

    def __contains__(self, key: int) -> bool:
        return bool(self.probe(np.array([key], np.uint64))[0])

    def probe(self, keys: np.ndarray) -> np.ndarray:
        """True for every key of the set, and for about one other key in 65,536."""
        if not len(self.slots):
            return np.zeros(len(keys), bool)
        places, marks = _places(keys, self.seed, self.segment, len(self.slots))
        return (self.slots[places[0]] ^ self.slots[places[1]] ^ self.slots[places[2]]) == marks


def _places(keys: np.ndarray, seed: int, segment: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The three slots of each key, and its fingerprint."""
    hashed = mix(keys + np.uint64(seed))
    first = (hashed >> np.uint64(32)) * np.uint64(size - 2 * segment) >> np.uint64(32)
    inner = np.uint64(segment - 1)
    second = first + np.uint64(segment) ^ (hashed >> np.uint64(16) & inner)
    third = first + np.uint64(2 * segment) ^ (hashed & inner)
    return np.stack([first, second, third]).astype(np.int64), mix(hashed).astype(np.uint16)


def build(keys: np.ndarray) -> FuseFilter:
    """A filter of the distinct `keys`; an empty set gives a filter that holds nothing."""
    keys = np.unique(keys.astype(np.uint64))
    n = len(keys)
    if not n:
        return FuseFilter(0, 1, np.zeros(0, np.uint16))
    segment = 1 << max(2, int(math.log(n + 1) / math.log(3.33) + 2.25))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n + 2))
    size = (max(1, math.ceil(room / segment) - 2) + 2) * segment
    for seed in range(1, 1000):
        if seed % 20 == 0:
            size += segment
        places, marks = _places(keys, seed, segment, size)
        slots = _fill(places, marks, size)
        if slots is not None:
            return FuseFilter(seed, segment, slots)
    raise ValueError("no seed separates the keys")


def _fill(places: np.ndarray, marks: np.ndarray, size: int) -> np.ndarray | None:
    """The slots, or None where some keys never come to stand alone."""
    n = places.shape[1]
    left = np.bincount(places.ravel(), minlength=size)
    owner = np.zeros(size, np.int64)
    np.bitwise_xor.at(owner, places.ravel(), np.tile(np.arange(n), 3))
    layers, gone = [], 0
    alone = np.flatnonzero(left == 1)
    while len(alone):
        key, at = np.unique(owner[alone], return_index=True)
        layers.append((key, alone[at]))
        gone += len(key)
        touched = places[:, key].ravel()
        np.subtract.at(left, touched, 1)
        np.bitwise_xor.at(owner, touched, np.tile(key, 3))
        touched = np.unique(touched)
        alone = touched[left[touched] == 1]
    if gone < n:
        return None
    slots = np.zeros(size, np.uint16)
    for key, slot in reversed(layers):
        a, b, c = places[:, key]
        slots[slot] = marks[key] ^ slots[a] ^ slots[b] ^ slots[c]
    return slots
