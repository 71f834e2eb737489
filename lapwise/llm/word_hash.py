"""Hash every word of many texts at once, with NumPy over the raw UTF-8 bytes.

The functions work on the concatenated bytes of a block of texts, so no Python code runs
per word. A word's hash is a 64-bit sum of random byte values times powers of an odd
number, mixed at the end; equal words give equal hashes in every process and run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Texts are taken in blocks of about this many bytes; one longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))
_SHINGLE_ODD = np.uint64(0xD6E8FEB86659FD93)
_powers = {_ODD: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo 2**64; kept up to the usual block size."""
    table = _powers[base]
    if len(table) < n:
        table = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        table[0] = 1
        np.cumprod(table, out=table)
        if n <= 4 * BLOCK_BYTES:
            _powers[base] = table
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit over the output."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_values(separators: bytes, fold_ascii_case: bool = True) -> np.ndarray:
    """The random 64-bit value of each byte: 0 for separators, A-Z like a-z if asked."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_ascii_case:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


_SMALL_ASCII = np.arange(256, dtype=np.uint8)
_SMALL_ASCII[65:91] += 32


def small_letters(data: np.ndarray) -> np.ndarray:
    """A copy with the capitals of ASCII and Latin-1 as small letters, in UTF-8."""
    small = _SMALL_ASCII[data]
    capital = np.zeros(len(small), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
    small[capital] += 32
    return small


def blocks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bytes, offsets into them) of blocks; a null text is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(ends, ends[first] + BLOCK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word in order, and the offsets of each text's words among them."""
    value = values[data]
    is_word = value != 0
    begins = is_word.copy()
    begins[1:] &= ~is_word[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = is_word[edges]
    starts = np.flatnonzero(begins)
    counts = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), counts
    value *= _power_table(_ODD, len(data))
    sums = np.add.reduceat(value, starts)
    return mix(sums * _power_table(_INVERSE, len(data))[starts]), counts


def word_beginnings(data: np.ndarray, offsets: np.ndarray, values: np.ndarray, lengths: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of words and of their first bytes, and the text that each belongs to.

    A word gives one hash for itself and one for each of `lengths` that it reaches.
    """
    value = values[data]
    words, counts = word_hashes(data, offsets, values)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(counts))
    if not len(words):
        return words, text
    begins = value != 0
    begins[1:] &= value[:-1] == 0
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = value[edges] != 0
    starts = np.flatnonzero(begins)
    limits = np.append(starts[1:], len(data))
    found, owners, total = [words], [text], np.zeros(len(starts), np.uint64)
    within, powers = np.ones(len(starts), bool), _power_table(_ODD, max(lengths, default=0) + 1)
    for n in range(max(lengths, default=0)):
        at = np.minimum(starts + n, len(data) - 1)
        within = within & (starts + n < limits) & (value[at] != 0)
        total = total + value[at] * powers[n]
        if n + 1 in lengths:
            found.append(mix(total[within] + np.uint64(n + 1)))
            owners.append(text[within])
    return np.concatenate(found), np.concatenate(owners)


def shingle_sets(texts: pa.Array, size: int, values: np.ndarray) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `size` words.

    A text with fewer words has its whole word sequence as the only member; one without
    words has an empty set.
    """
    for _, data, offsets in blocks(texts):
        words, at = word_hashes(data, offsets, values)
        shingles = np.zeros(max(len(words) - size + 1, 0), np.uint64)
        for j in range(size):
            shingles = shingles * _SHINGLE_ODD + words[j : j + len(shingles)]
        shingles = mix(shingles)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True):
            if b - a >= size:
                own = np.sort(shingles[a : b - size + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for w in words[a:b]:
                    whole = whole * _SHINGLE_ODD + w
                yield mix(whole)
            else:
                yield np.zeros(0, np.uint64)
