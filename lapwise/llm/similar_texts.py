"""Join texts whose sets of word shingles are alike (Jaccard similarity of 0.75 or more).

Uses PartEnum signatures (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins").
Shingles are hashed, and the range of hashes is cut into as many partitions as suit a band of
set sizes. What a set holds of one partition is a signature. Two similar sets differ in at
most a third of the smaller one's size, each difference spoils one partition at most, and
every set fills more partitions than that: so a set need only emit that many signatures and
one more, picked in an order common to all sets, and every similar pair shares one. The order
puts widespread signatures last, which keeps passages that many texts quote out of the way.

Texts that share a signature meet at the bucket's member of least hash, its centre. Copies
and near copies meet at few centres however many they are. Each centre's group is looked at
in blocks: first by a small profile of each set, which bounds how much two sets can share and
clears out those that only quote the same passage, then exactly. It gives only the links that
hold its members together, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.llm.components import connected_components
from lapwise.llm.tables import read_table, same_columns, stored
from lapwise.llm.word_hash import byte_values, mix, shingle_sets

#: Words per shingle, and the white space between words.
WORDS, SPACE = 5, b" \t\n\x0b\x0c\r"
#: Widespread signatures that the common order knows; the rest count as rare. The order
#: affects only how many texts are compared, never which links are found.
KNOWN_WIDESPREAD = 1 << 18
#: Sets smaller than this have a partition for each possible shingle.
SMALL = 64
#: Members of a centre's group that meet in one task at most: two blocks of half as many.
BLOCK = 512
#: Signatures that are counted together when looking for widespread ones, and texts whose
#: signatures are passed on together.
COUNTED, SLICE = 1 << 22, 2000
#: What is compared together: a centre's group, and two of its blocks.
KEY = ["centre", "one", "other"]


def partition_bits(n: int) -> int:
    """The band of a set of n shingles: 2**bits partitions, of half to two shingles each."""
    return 64 if n < SMALL else 2 * ((n.bit_length() - 1) // 2) + 1


def bands(n: int) -> set[int]:
    """A similar pair meets in the smaller set's band, so the larger set also emits there."""
    return {partition_bits(n), partition_bits(-(-3 * n // 4))}


def partition_signatures(shingles: np.ndarray, bits: int) -> np.ndarray:
    """A hash of what the sorted set holds in each partition that is not empty."""
    if bits == 64:
        return mix(shingles + np.uint64(bits))
    part = shingles >> np.uint64(64 - bits)
    begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    return mix(np.add.reduceat(mix(shingles), begins) + np.uint64(bits))


def signatures(shingles: np.ndarray, widespread: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The signatures that a set emits. `widespread` is sorted; `spread` has their counts."""
    emitted = []
    for bits in bands(len(shingles)):
        own = np.sort(partition_signatures(shingles, bits))
        if len(widespread):
            at = np.minimum(np.searchsorted(widespread, own), len(widespread) - 1)
            count = np.where(widespread[at] == own, spread[at], 0)
            own = own[np.argsort(count, kind="stable")]
        emitted.append(own[: len(shingles) // 3 + 1])
    return np.concatenate(emitted)


def set_hash(shingles: np.ndarray) -> int:
    """Equal sets share it; used as their common name. Signed, as Spark's long."""
    return int(mix(np.array([shingles.sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def profile(shingles: np.ndarray) -> np.ndarray:
    """How many of the set's hashes lie in each of 2**bits ranges, of two to four on average."""
    bits = max(len(shingles).bit_length() - 2, 0)
    ranges = (shingles >> np.uint64(32)).astype(np.int64) >> (32 - bits)
    return np.minimum(np.bincount(ranges, minlength=1 << bits), 255).astype(np.uint8)


def _sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    return shingle_sets(batch["text"], WORDS, byte_values(SPACE))


def describe_sets(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles`, `set` (null if empty) and `profile` of each text, and rows that
    hold `often`, signatures met more than once among neighbouring texts, with counts."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, profiles, near, counted = [], [], [], [], []
            seen, waiting = set(), 0

            def count() -> None:
                if near:
                    found, times = np.unique(np.concatenate(near), return_counts=True)
                    counted.extend(zip(found[times > 1].view(np.int64).tolist(), times[times > 1].tolist(), strict=True))
                    near.clear()

            for shingles in _sets(batch):
                sizes.append(len(shingles))
                names.append(set_hash(shingles) if len(shingles) else None)
                profiles.append(profile(shingles).tobytes())
                if len(shingles) and names[-1] not in seen:
                    seen.add(names[-1])
                    near += [partition_signatures(shingles, bits) for bits in bands(len(shingles))]
                    waiting += len(near[-1])
                    if waiting >= COUNTED:
                        count()
                        waiting = 0
            count()
            ids = pa.concat_arrays([batch["doc_id"], pa.nulls(1, batch["doc_id"].type)])
            often = pa.array([None] * len(sizes) + [[{"signature": s, "times": t} for s, t in counted]], pa.list_(pa.struct([("signature", pa.int64()), ("times", pa.int64())])))
            yield pa.RecordBatch.from_arrays([ids, pa.array([*sizes, None], pa.int64()), pa.array([*names, None], pa.int64()), pa.array([*profiles, None], pa.binary()), often], names=["doc_id", "n_shingles", "set", "profile", "often"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, n_shingles long, set long, profile binary, often array<struct<signature: long, times: long>>")


def _widespread(described: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most widespread signatures, sorted, and their counts: KNOWN_WIDESPREAD at most."""
    each = described.where("often is not null").select(F.inline("often"))
    top = each.groupBy("signature").agg(F.sum("times").alias("times")).orderBy(F.desc("times"), "signature").limit(KNOWN_WIDESPREAD).toArrow()
    found = top["signature"].to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(found)
    return found[order], top["times"].to_numpy()[order]


def meeting_points(docs: DataFrame, widespread: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """`set` and `centre` for every set that shares a signature with another, centres too."""
    shared = docs.sparkSession.sparkContext.broadcast(widespread)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, names, emitted = set(), [], []
            for shingles in _sets(batch):
                if len(shingles) and (name := set_hash(shingles)) not in seen:
                    seen.add(name)
                    own = signatures(shingles, *shared.value)
                    names.append(np.full(len(own), name, np.int64))
                    emitted.append(own.view(np.int64))
                if len(names) >= SLICE:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(np.concatenate(emitted))], names=["set", "signature"])
                    names, emitted = [], []
            if names:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(names)), pa.array(np.concatenate(emitted))], names=["set", "signature"])

    rows = docs.select("text").mapInArrow(emit, "set long, signature long")
    bucket = Window.partitionBy("signature")
    ends = rows.select("set", F.min("set").over(bucket).alias("centre"), F.max("set").over(bucket).alias("last"))
    return ends.where("centre < last").select("set", "centre").distinct()


def _links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions that join each group of linked sets, one fewer than its members."""
    n, sizes = len(sets), np.array([len(s) for s in sets], np.int64)
    shingles, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, common = np.repeat(np.arange(n), sizes), np.zeros((n, n), np.float32)
    columns = np.cumsum(times > 1) - 1
    row, column = row[times[column] > 1], columns[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = max(1, (1 << 21) // n)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        part = np.zeros((n, width), np.float32)
        part[row[a:b], column[a:b] - first] = 1
        common += part @ part.T
    linked = 100 * common >= 75 * (sizes[:, None] + sizes[None, :] - common)
    joins, left = [], np.ones(n, bool)
    for start in range(n):
        if not left[start]:
            continue
        left[start] = False
        ahead = [start]
        while ahead:
            at = ahead.pop()
            found = np.flatnonzero(linked[at] & left)
            left[found] = False
            ahead += found.tolist()
            joins += [(at, other) for other in found.tolist()]
    return joins


def _groups(batches: Iterator[pa.RecordBatch], value: str) -> Iterator[tuple[tuple, list[int], list[bytes]]]:
    """Key, set names and values of each group of two or more; rows come sorted by key."""
    group, names, values = None, [], []
    for batch in batches:
        keys = zip(*[batch[c].to_pylist() for c in KEY], strict=True)
        for key, name, packed in zip(keys, batch["set"].to_pylist(), batch[value].to_pylist(), strict=True):
            if key != group:
                if len(names) > 1:
                    yield group, names, values
                group, names, values = key, [], []
            names.append(name)
            values.append(packed)
    if len(names) > 1:
        yield group, names, values


def _possible(profiles: list[np.ndarray]) -> np.ndarray:
    """Which sets may be similar to another one, as far as the profiles tell.

    Two sets share at most the smaller count of each range. Similar sets differ in size by a
    third at most, so their profiles have as many ranges, or one has twice as many.
    """
    sizes = np.array([p.sum(dtype=np.int64) for p in profiles])
    lengths = np.array([len(p) for p in profiles])
    by_length = {n: (np.flatnonzero(lengths == n), np.stack([profiles[i] for i in np.flatnonzero(lengths == n)])) for n in set(lengths.tolist())}
    halves = lambda p: p.reshape(*p.shape[:-1], -1, 2).sum(-1, dtype=np.uint16)
    halved = {n: halves(rows) for n, (_, rows) in by_length.items() if n > 1}
    possible = np.zeros(len(profiles), bool)
    for i, own in enumerate(profiles):
        if possible[i]:
            continue
        for n, mine, theirs in ((len(own), own, by_length), (2 * len(own), own, halved), (len(own) // 2, halves(own) if len(own) > 1 else own, by_length)):
            if n not in theirs:
                continue
            others = by_length[n][0]
            rows = theirs[n] if theirs is halved else theirs[n][1]
            shared = np.minimum(rows, mine).sum(1, dtype=np.int64)
            alike = others[(100 * shared >= 75 * (sizes[others] + sizes[i] - shared)) & (others != i)]
            if len(alike):
                possible[alike] = possible[i] = True
    return possible


def _screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each group that may be similar to another member."""
    for key, names, values in _groups(batches, "profile"):
        kept = np.array(names, np.int64)[_possible([np.frombuffer(v, np.uint8) for v in values])]
        if len(kept):
            yield pa.RecordBatch.from_arrays([*[pa.array([k] * len(kept), t) for k, t in zip(key, (pa.int64(), pa.int32(), pa.int32()), strict=True)], pa.array(kept)], names=[*KEY, "set"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group."""
    for _, names, values in _groups(batches, "shingles"):
        joins = _links([np.frombuffer(v, np.uint32) for v in values])
        yield pa.RecordBatch.from_arrays([pa.array([names[a] for a, _ in joins], pa.int64()), pa.array([names[b] for _, b in joins], pa.int64())], names=["a", "b"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # 32 of the 64 bits are enough to tell apart the shingles of the few texts that meet.
        packed = [(s >> np.uint64(32)).astype(np.uint32).tobytes() for s in _sets(batch)]
        yield pa.RecordBatch.from_arrays([batch["set"], batch["groups"], pa.array(packed, pa.binary())], names=["set", "groups", "shingles"])


def links(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Links `a`, `b` between the names of similar, different sets: enough of them to join
    every group that similarity joins."""
    meetings = stored(meeting_points(docs, _widespread(described)), "meeting-points")
    sizes = meetings.groupBy("centre").agg(F.count("*").alias("members"))
    chosen = described.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("profile").alias("profile"))
    # Every two blocks of a group meet once; a group of one block is looked at as it is.
    blocks = F.ceil(F.col("members") / (BLOCK // 2)).cast("int")
    dealt = meetings.join(sizes, "centre").withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = dealt.select("centre", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"), "set")
    profiled = met.join(chosen.select("set", "profile"), "set").repartition(*KEY).sortWithinPartitions(*KEY)
    possible = stored(profiled.mapInArrow(_screen, "centre long, one int, other int, set long"), "possible-links")

    wanted = possible.groupBy("set").agg(F.collect_list(F.struct(*KEY)).alias("groups")).join(chosen.select("set", "doc_id"), "set")
    texts = docs.select("doc_id", "text").join(wanted.hint("merge"), "doc_id")
    groups = "array<struct<centre: long, one: int, other: int>>"
    packed = texts.select("set", "groups", "text").mapInArrow(_pack, f"set long, groups {groups}, shingles binary")
    each = packed.select("set", "shingles", F.inline("groups"))
    return each.repartition(*KEY).sortWithinPartitions(*KEY).mapInArrow(_compare, "a long, b long")


def similar_groups(docs: DataFrame) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the least id reachable over links.

    A-Z count as a-z. Texts with fewer words than a shingle are one shingle as a whole; a
    null, empty or blank text has no shingles and stands alone. Texts with equal sets are
    linked without a comparison. Rows that repeat an id are returned as often as they come
    and must repeat its text; an empty table gives an empty result.
    """
    described = stored(describe_sets(docs), "shingle-sets")
    rows = described.where("often is null")
    found = connected_components(links(docs, described)).select(F.col("node").alias("set"), F.col("component").alias("root"))
    names = rows.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("least"), F.count("*").alias("members"))
    rooted = names.join(found, "set", "left").select("set", "least", "members", F.coalesce("root", "set").alias("root"))
    of_root = rooted.groupBy("root").agg(F.min("least").alias("component_id"), F.sum("members").alias("members"))
    groups = stored(rooted.select("set", "root").join(of_root.where("members > 1"), "root").select("set", "component_id"), "similar-groups")
    return rows.join(groups, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_similar(docs: DataFrame) -> DataFrame:
    """`docs` with only the row of least id of each group of similar texts; all columns stay.

    Rows with a null id are kept.
    """
    dropped = stored(similar_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("_gone")).distinct(), "dropped-similar")
    return same_columns(docs.join(dropped, F.col("doc_id") == F.col("_gone"), "left_anti"), docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar texts that each document belongs to."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
