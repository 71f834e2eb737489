"""Find exact copies of texts in a new batch and in an immutable snapshot.

The snapshot's digests are dealt into shards, and each shard becomes a static binary fuse
filter. The new batch is first grouped by digest on its own, so a text copied a million
times is one row from there on. The filters screen these digests; only what they let
through is joined to the snapshot's exact groups, where the texts are compared byte by byte.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm import fuse_filter
from lapwise.llm.tables import read_table, same_columns, stored

#: Digests per filter; the number of shards grows with the data, a shard does not.
FILTER_KEYS = 1 << 14


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def text_digests(docs: DataFrame) -> DataFrame:
    """`doc_id` and the SHA-256 of each text; a null text counts as empty."""
    return docs.select("doc_id", F.unhex(F.sha2(_text().cast("binary"), 256)).alias("digest"))


def _grouped(digests: DataFrame) -> DataFrame:
    """One row per digest: its largest id and its number of rows."""
    return digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("size"))


def _with_shard(groups: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("digest")
    return groups.select(F.pmod(key, F.lit(shards)).cast("int").alias("shard"), key.alias("key"), "digest")


def snapshot_filters(groups: DataFrame, shards: int) -> DataFrame:
    """One filter per shard of the snapshot's distinct digests, as a table to be kept with it."""

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        made = fuse_filter.build(rows["key"].to_numpy().view(np.uint64))
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "seed": made.seed, "segment": made.segment, "slots": [made.slots.tobytes()]})

    keyed = _with_shard(groups, shards).select("shard", "key")
    return stored(keyed.groupBy("shard").applyInPandas(build, "shard int, seed int, segment int, slots binary"), "fuse-filters")


def screen(groups: DataFrame, filters: DataFrame, shards: int) -> DataFrame:
    """The digests of `groups` that the snapshot holds, and a few in 65,536 that it does not."""

    def probe(rows: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        if not len(rows) or not len(found):
            return rows[["digest"]].iloc[:0]
        kept = found.iloc[0]
        known = fuse_filter.FuseFilter(int(kept["seed"]), int(kept["segment"]), np.frombuffer(kept["slots"], np.uint16))
        return rows.loc[known.probe(rows["key"].to_numpy().view(np.uint64)), ["digest"]]

    keyed = _with_shard(groups, shards)
    return keyed.groupBy("shard").cogroup(filters.groupBy("shard")).applyInPandas(probe, "digest binary")


def _same_bytes(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The digests among `pairs` (`digest`, `keep_id`, `old_id`) whose two texts are equal.

    Texts and ids meet by a sort-merge join at every size: the ids grow with the data, so
    sending them to all executors would only work for small inputs.
    """
    ends = pairs.select("digest", F.explode(F.array("keep_id", "old_id")).alias("doc_id"))
    texts = docs.select("doc_id", _text().alias("text")).join(ends.hint("merge"), "doc_id")
    return texts.groupBy("digest").agg(F.countDistinct("text").alias("texts")).where("texts = 1").select("digest")


def copy_groups(snapshot: DataFrame, batch: DataFrame) -> DataFrame:
    """`digest`, `keep_id` and `size` of every text that two or more rows share.

    Both inputs have `doc_id` and `text`. Either may be empty; the largest id of a group is
    the one to keep. Rows without an id count in a group's size but are not chosen while
    another row has one.
    """
    old, new = stored(_grouped(text_digests(snapshot)), "snapshot-digests"), stored(_grouped(text_digests(batch)), "batch-digests")
    shards = max(old.count(), new.count()) // FILTER_KEYS + 1
    passed = screen(new, snapshot_filters(old, shards), shards)
    was = old.select("digest", F.col("keep_id").alias("old_id"), F.col("size").alias("old_size"))
    pairs = stored(new.join(passed, "digest").join(was, "digest"), "known-digests")
    known = pairs.join(_same_bytes(snapshot.unionByName(batch), pairs), "digest")
    both = known.select("digest", F.greatest("keep_id", "old_id").alias("keep_id"), (F.col("size") + F.col("old_size")).alias("size"))
    alone = old.unionByName(new).where("size > 1").join(known, "digest", "left_anti")
    return stored(both.unionByName(alone), "copy-groups")


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per row of `docs`: `doc_id`, `digest`, `keep_id`, `group_size` and `kept`.

    Ids are taken as given out in order of arrival: the lower half of their range is the
    snapshot, the upper half the new batch. Where the halves differ in size, only the work
    is dealt differently. A null text counts as empty; rows that repeat an id stand or fall
    together; an empty table gives an empty result. Other columns are not looked at.
    """
    docs = docs.select("doc_id", "text")
    least, most = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    middle = least + (most - least) // 2 if least is not None else 0
    is_old = F.coalesce(F.col("doc_id") <= middle, F.lit(False))
    groups = copy_groups(docs.where(is_old), docs.where(~is_old))
    keep = F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return text_digests(docs).join(groups, "digest", "left").select(
        "doc_id", "digest", keep.alias("keep_id"), F.coalesce("size", F.lit(1)).alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept")
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """`docs` without the rows that a copy with a larger id replaces; all columns stay."""
    dropped = stored(mark_copies(docs).where("not kept").select("doc_id").distinct(), "dropped-copies")
    gone = dropped.select(F.col("doc_id").alias("_gone"))
    return same_columns(docs.join(gone, F.col("doc_id").eqNullSafe(F.col("_gone")), "left_anti"), docs.columns)


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the copy of its text that stays and the size of its group."""
    marked = mark_copies(read_table(spark, sf_dir, "documents"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
