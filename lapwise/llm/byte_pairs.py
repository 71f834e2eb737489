"""Encode text as byte-pair tokens and decode it again.

Merging works on a rank queue: a bucket for each merge rank holds the positions, in a linked
list of parts, where that merge is possible, and a two-level bitmap of non-empty buckets
gives the next rank by find-first-set. A merge only adds entries beside it; entries whose
parts have changed since are skipped when they come up.

All distinct pieces of a batch of texts go through one queue together, so each step merges
one rank in thousands of pieces at once. A single run of text without a break can be as long
as the text; beyond LONG_PIECE bytes it has a queue of its own, which takes n log n steps.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from lapwise.llm.tables import read_table

#: How the tokenizer's vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts that hold nothing but ASCII and Latin letters, which is faster.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_LATIN_SPLIT = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s+")
_NOT_LATIN = re.compile("[^\\x00-\\x1b\\x20-\\x7f\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]")
#: Bytes for pieces and their tokens that a worker remembers, and what each takes besides.
REMEMBERED_BYTES, PIECE_OVERHEAD = 48 << 20, 200
#: Bytes of text that are encoded together, and the pieces taken at once from one text.
SLICE_BYTES, CHUNK = 1 << 21, 1 << 18
LONG_PIECE = 256

_LEAF = 8


class RankBitmap:
    """The set of ranks that have entries, as a summary word over leaves of 256 bits."""

    def __init__(self) -> None:
        self.leaves: dict[int, int] = {}
        self.summary = 0

    def add(self, rank: int) -> None:
        leaf = rank >> _LEAF
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & (1 << _LEAF) - 1)
        self.summary |= 1 << leaf

    def lowest(self) -> int:
        """The lowest rank; the set must not be empty."""
        leaf = (self.summary & -self.summary).bit_length() - 1
        bits = self.leaves[leaf]
        return leaf << _LEAF | (bits & -bits).bit_length() - 1

    def remove_lowest(self) -> None:
        leaf = (self.summary & -self.summary).bit_length() - 1
        self.leaves[leaf] &= self.leaves[leaf] - 1
        if not self.leaves[leaf]:
            self.summary &= self.summary - 1


def merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The tokens of one piece: again and again the leftmost pair of lowest rank merges."""
    n = len(piece)
    ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
    waiting, buckets, pair_rank = RankBitmap(), {}, [-1] * n

    def offer(i: int) -> None:
        """Queue the pair that begins with the part at i, if it can merge."""
        middle = ends[i]
        rank = ranks.get(piece[i : ends[middle]], -1) if middle < n else -1
        pair_rank[i] = rank
        if rank >= 0:
            if rank not in buckets:
                buckets[rank] = []
                waiting.add(rank)
            heappush(buckets[rank], i)

    for i in range(n - 1):
        offer(i)
    while waiting.summary:
        rank = waiting.lowest()
        i = heappop(buckets[rank])
        if not buckets[rank]:
            del buckets[rank]
            waiting.remove_lowest()
        if pair_rank[i] != rank:
            continue
        gone = ends[i]
        ends[i] = ends[gone]
        pair_rank[gone] = -1
        if ends[i] < n:
            before[ends[i]] = i
        offer(i)
        if before[i] >= 0:
            offer(before[i])
    tokens, i = [], 0
    while i < n:
        tokens.append(ranks[piece[i : ends[i]]])
        i = ends[i]
    return tokens


class PairRanks:
    """The rank at which two neighbouring tokens merge, looked up for whole arrays."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        found = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    found[left << 32 | right] = rank
        self.keys = np.array(sorted(found) or [-1], np.int64)
        self.ranks = np.array([found.get(k, -1) for k in self.keys.tolist()], np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """-1 where the two do not merge; negative tokens stand for no token."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.ranks[at], -1)


def merge_many(pieces: list[bytes], byte_tokens: np.ndarray, pair_ranks: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all pieces, one after another, and the number of tokens of each."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces], np.int64)
    n, last = len(data), np.cumsum(lengths) - 1
    piece = np.repeat(np.arange(len(pieces)), lengths)
    # Position n is a part that never merges: every list of parts ends there.
    token = np.append(byte_tokens[data], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[last] = n
    before[last - lengths + 1] = n
    pair_rank = np.append(pair_ranks(token[:n], token[after[:n]]), -1)
    waiting, buckets = RankBitmap(), {}

    def push(positions: np.ndarray) -> None:
        rank = pair_rank[positions]
        positions, rank = positions[rank >= 0], rank[rank >= 0]
        if not len(rank):
            return
        order = np.argsort(rank, kind="stable")
        positions, rank = positions[order], rank[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        begins = [0, *cuts.tolist()]
        for r, a, b in zip(rank[begins].tolist(), begins, [*begins[1:], len(rank)], strict=True):
            if r in buckets:
                buckets[r].append(positions[a:b])
            else:
                buckets[r] = [positions[a:b]]
                waiting.add(r)

    push(np.arange(n))
    while waiting.summary:
        rank = waiting.lowest()
        waiting.remove_lowest()
        entries = buckets.pop(rank)
        i = entries[0] if len(entries) == 1 else np.unique(np.concatenate(entries))
        i = i[pair_rank[i] == rank]
        if not len(i):
            continue
        if len(i) > 1:
            own = piece[i]
            later = np.append(False, own[1:] == own[:-1])
            if later.any():  # a piece's first merge may open one of lower rank
                push(i[later])
                i = i[~later]
        gone = after[i]
        beyond, left = after[gone], before[i]
        token[i], after[i], before[beyond] = rank, beyond, i
        token[gone] = pair_rank[gone] = -1
        left = left[left < n]
        pair_rank[i] = pair_ranks(token[i], token[beyond])
        pair_rank[left] = pair_ranks(token[left], token[after[left]])
        push(np.concatenate([i, left]))
    alive = token[:n] >= 0
    return token[:n][alive], np.bincount(piece[alive], minlength=len(pieces))


class Encoder:
    """Encodes texts with one vocabulary; remembers the tokens of pieces it has met."""

    def __init__(self, vocabulary: bytes, pattern: str = SPLIT_PATTERN, pair_ranks: PairRanks | None = None) -> None:
        """`vocabulary` has a line for each token: its bytes in base 64, a space, its rank.

        `pair_ranks` is that of an encoder with the same vocabulary, to save making it again.
        """
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in vocabulary.splitlines() if line)}
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.token_lengths = np.array([len(t) for t in tokens], np.int64)
        self.token_begins = np.cumsum(self.token_lengths) - self.token_lengths
        self.byte_tokens = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        self.pair_ranks = pair_ranks or PairRanks(self.ranks)
        self.split = regex.compile(pattern)
        self.latin = pattern == SPLIT_PATTERN
        self.forget()

    def forget(self) -> None:
        self.places, self.packed, self.remembered = _Places(), [], 0

    def _pieces(self, text: str) -> Iterator[list[str]]:
        split = _LATIN_SPLIT if self.latin and not _NOT_LATIN.search(text) else self.split
        if len(text) <= CHUNK:
            yield split.findall(text)
            return
        pieces = (found.group() for found in split.finditer(text))
        while chunk := list(islice(pieces, CHUNK)):
            yield chunk

    def _learn(self) -> None:
        """Encode the pieces that were met since the last call."""
        fresh = [p.encode() for p in islice(self.places, len(self.packed), None)]
        done = [np.array([self.ranks[p]], "<u4").tobytes() if p in self.ranks else None for p in fresh]
        short = [i for i, p in enumerate(fresh) if done[i] is None and len(p) <= LONG_PIECE]
        if short:
            tokens, counts = merge_many([fresh[i] for i in short], self.byte_tokens, self.pair_ranks)
            flat, ends = tokens.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
            for i, a, b in zip(short, [0, *ends], ends, strict=False):
                done[i] = flat[a:b]
        fresh_packed = [np.array(merge_long(p, self.ranks), "<u4").tobytes() if d is None else d for p, d in zip(fresh, done, strict=True)]
        self.packed += fresh_packed
        self.remembered += PIECE_OVERHEAD * len(fresh) + sum(map(len, fresh)) + sum(map(len, fresh_packed))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The tokens of each text as little-endian 32-bit numbers; a null text has none.

        New pieces of all the texts are merged together, so callers pass them in slices.
        """
        waiting = []
        for text in texts:
            of_text = array("I")
            for pieces in self._pieces(text or ""):
                of_text.extend(map(self.places.__getitem__, pieces))
            waiting.append(of_text)
        self._learn()
        for of_text in waiting:
            yield b"".join(map(self.packed.__getitem__, of_text))
        if self.remembered > REMEMBERED_BYTES:
            self.forget()

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed tokens stand for."""
        ids = np.frombuffer(packed, "<u4")
        parts = []
        for a in range(0, len(ids), CHUNK):
            chunk = ids[a : a + CHUNK]
            lengths = self.token_lengths[chunk]
            ends = np.cumsum(lengths)
            parts.append(self.token_bytes[np.arange(ends[-1]) + np.repeat(self.token_begins[chunk] - ends + lengths, lengths)].tobytes())
        return b"".join(parts)


class _Places(dict):
    """Numbers pieces in the order in which they are first met."""

    def __missing__(self, piece: str) -> int:
        place = self[piece] = len(self)
        return place


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A rank file from `folder`, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


_encoders: dict[int, Encoder] = {}


def _share(spark: SparkSession, vocabulary: bytes) -> Broadcast:
    """The vocabulary and its pair ranks, worked out once for all workers."""
    return spark.sparkContext.broadcast((vocabulary, Encoder(vocabulary).pair_ranks))


def _encoder(shared: Broadcast) -> Encoder:
    """One encoder per worker and vocabulary, kept from task to task."""
    vocabulary, pair_ranks = shared.value
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(vocabulary, pair_ranks=pair_ranks)
    return _encoders[key]


def _slices(batches: Iterable[pa.RecordBatch], text: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(int(np.searchsorted(ends, before + SLICE_BYTES, side="right")), first + 1)
            yield batch.slice(first, last - first)
            first = last


def token_digests(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """`doc_id`, `n_tokens`, `ids_sha256` and `decoded_sha256` for every row.

    The second digest is that of the bytes decoded from the tokens, so it equals the text's
    own. A null text counts as empty: no tokens, and the digests of nothing.
    """
    shared = _share(docs.sparkSession, vocabulary)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in _slices(batches, 1):
            counts, ids, decoded = [], [], []
            for packed in encoder.encode(text.as_py() for text in batch["text"]):
                counts.append(len(packed) // 4)
                ids.append(hashlib.sha256(packed).hexdigest())
                decoded.append(hashlib.sha256(encoder.decode(packed)).hexdigest())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(digests, f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def with_tokens(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """`docs` with `token_ids`, the tokens of `text`, in place of any column of that name.

    A null text has no tokens; ids keep the order of the text.
    """
    shared = _share(docs.sparkSession, vocabulary)
    docs = docs.drop("token_ids")
    text = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared)
        for batch in _slices(batches, text):
            packed = list(encoder.encode(value.as_py() for value in batch.column(text)))
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=schema.names)

    return docs.mapInArrow(encode, schema)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, and of what its tokens decode to."""
    return token_digests(read_table(spark, sf_dir, "documents"), read_vocabulary())
