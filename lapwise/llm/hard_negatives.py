"""Mine hard negatives for contrastive training: rows of other labels that score almost, but not
quite, as high against an anchor as a row of the anchor's own label.

Both searches, for positives and for negatives, are threshold joins in the manner of L2AP. A
block of vectors is indexed by dimension, those that carry most first. Partial scores add up
dimension by dimension; by the Cauchy-Schwarz inequality, the norms of what remains bound what a
pair can still gain, so pairs that cannot reach the threshold drop out. Dimensions in which a
vector's remaining norm is too small to reach it alone are left out of the index and read only
to complete the score of a pair that got so far. A search starts with a high threshold and
lowers it for those anchors whose windows are not full yet.

Rows and anchors meet in blocks of bounded size, so no task holds more than two of them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.llm.tables import stored

#: Rows and anchors of one block, and anchors searched at once.
BLOCK_ROWS, BLOCK_ANCHORS, SEARCH_ANCHORS = 8192, 16384, 256
#: Vectors count in steps of 1 / SCALE.
SCALE = 256
#: Longest vector whose scores are exact, in those steps.
MAX_NORM = float(1 << 25)
#: Pieces in which the dimensions are added up.
PIECES = 4

POSITIVE_COLUMNS = ["anchor_id", "positive_id", "positive_score"]
NEGATIVE_COLUMNS = ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"]


@dataclass
class Vectors:
    """Rows of one block, each id once, in order of their ids."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def part(self, chosen: np.ndarray) -> Vectors:
        return Vectors(self.ids[chosen], self.labels[chosen], self.values[chosen])


def read_vectors(table: pa.Table, width: int) -> Vectors:
    """The vectors of an Arrow table in whole steps; missing trailing components are zero."""
    lists = table.column("embedding").combine_chunks()
    lengths = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    values = np.zeros((len(lengths), width))
    values[np.arange(width) < lengths[:, None]] = np.floor(SCALE * lists.flatten().to_numpy(zero_copy_only=False).astype(float))
    found = Vectors(table.column("vec_id").to_numpy(), table.column("label").to_numpy(), values)
    found = found.part(np.linalg.norm(values, axis=1) <= MAX_NORM)
    found = found.part(np.lexsort([*found.values.T[::-1], found.labels, found.ids]))
    return found.part(np.flatnonzero(np.diff(found.ids, prepend=found.ids[:1] - 1)))


class DimensionIndex:
    """Vectors by dimension, with the norms of what follows each piece of the dimensions."""

    def __init__(self, rows: np.ndarray) -> None:
        self.order = np.argsort(-(rows**2).sum(axis=0), kind="stable")
        self.rows = rows[:, self.order]
        self.edges = np.linspace(0, rows.shape[1], PIECES + 1).astype(int)
        self.rest = self._rest(self.rows)

    def _rest(self, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt([(vectors[:, edge:] ** 2).sum(axis=1) for edge in self.edges])

    def at_least(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs that score at least the anchor's threshold: anchor, row and score."""
        anchors = anchors[:, self.order]
        rest = self._rest(anchors)
        # What a row must have left to reach the lowest threshold without its earlier dimensions.
        weakest = np.min(thresholds / np.maximum(rest[0], 1e-9))
        active, partial = np.arange(len(self.rows)), np.zeros((len(self.rows), len(anchors)))
        found = []
        for piece in range(PIECES):
            low, high = self.edges[piece], self.edges[piece + 1]
            partial += self.rows[active, low:high] @ anchors[:, low:high].T
            # Scores are whole numbers, so half a step covers the rounding of the norms.
            possible = partial + np.outer(self.rest[piece + 1][active], rest[piece + 1]) >= thresholds - 0.5
            last = piece == PIECES - 1
            unindexed = np.full(len(active), True) if last else self.rest[piece + 1][active] < weakest
            row, anchor = np.nonzero(possible & unindexed[:, None])
            scores = partial[row, anchor]
            if not last:
                scores = scores + self._remainder(active[row], anchors, anchor, high)
            reached = scores >= thresholds[anchor]
            found.append((anchor[reached], active[row[reached]], scores[reached]))
            stay = possible.any(axis=1) & ~unindexed
            active, partial = active[stay], partial[stay]
            if not len(active):
                break
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def _remainder(self, row: np.ndarray, anchors: np.ndarray, anchor: np.ndarray, start: int) -> np.ndarray:
        scores, step = np.zeros(len(row)), 1 << 16
        for at in range(0, len(row), step):
            here = slice(at, at + step)
            scores[here] = np.einsum("ij,ij->i", self.rows[row[here], start:], anchors[anchor[here], start:])
        return scores


def best_in_windows(
    rows: Vectors, anchors: Vectors, low: np.ndarray, high: np.ndarray, size: int, allowed: Callable
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor and each of its windows, the `size` best rows that score in it.

    `low` and `high` hold the windows' bounds, one line per anchor; a window with low > high is
    empty. `allowed(anchor, row)` says which pairs count. Returns anchor, window, row and score;
    among equal scores the rows with smaller ids are taken.
    """
    index, found = DimensionIndex(rows.values), []
    floor = np.where(low <= high, low, np.inf).min(axis=1)
    norms, longest = np.linalg.norm(anchors.values, axis=1), index.rest[0].max(initial=0)
    least_high = np.where(low <= high, high, np.inf).min(axis=1)
    threshold = 0.9 * np.minimum(least_high, norms * longest)
    waiting = np.flatnonzero(np.isfinite(floor) | (floor == -np.inf))
    while len(waiting):
        # No score is below minus the product of the norms; near zero, the threshold goes there.
        bottom = np.maximum(floor, -norms * longest - 1)
        threshold = np.where(threshold <= 0.05 * norms * longest, bottom, np.maximum(threshold, bottom))
        still = []
        for at in range(0, len(waiting), SEARCH_ANCHORS):
            chunk = waiting[at : at + SEARCH_ANCHORS]
            anchor, row, score = index.at_least(anchors.values[chunk], threshold[chunk])
            counts = allowed(chunk[anchor], row)
            anchor, row, score = anchor[counts], row[counts], score[counts]
            order = np.lexsort((row, -score, anchor))
            anchor, row, score = anchor[order], row[order], score[order]
            full, picked = np.full(len(chunk), True), []
            for window in range(low.shape[1]):
                lower, upper = low[chunk, window], high[chunk, window]
                inside = np.flatnonzero((score >= lower[anchor]) & (score <= upper[anchor]))
                owner = anchor[inside]
                rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
                taken = inside[rank < size]
                picked.append((anchor[taken], np.full(len(taken), window), row[taken], score[taken]))
                enough = np.bincount(anchor[taken], minlength=len(chunk)) == size
                full &= enough | (lower > upper) | (threshold[chunk] <= np.maximum(lower, bottom[chunk]))
            anchor, window, row, score = (np.concatenate(part) for part in zip(*picked, strict=True))
            done = full[anchor]
            found.append((chunk[anchor[done]], window[done], row[done], score[done]))
            still.append(chunk[~full])
        waiting = np.concatenate(still)
        threshold = threshold * 0.75
    if not found:
        return tuple(np.zeros(0, int) for _ in range(4))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _positives(rows: Vectors, anchors: Vectors, size: int) -> pa.Table:
    """The best rows of each anchor's label in this block, except the anchor itself."""
    found = [(np.zeros(0, np.int64),) * 3]
    for label in np.unique(anchors.labels):
        own, asking = rows.part(rows.labels == label), anchors.part(anchors.labels == label)
        everything = np.full((len(asking.ids), 1), np.inf)
        anchor, _, row, score = best_in_windows(own, asking, -everything, everything, size, lambda a, r: own.ids[r] != asking.ids[a])
        found.append((asking.ids[anchor], own.ids[row], score.astype(np.int64)))
    columns = [np.concatenate(part) for part in zip(*found, strict=True)]
    return pa.table(dict(zip(POSITIVE_COLUMNS, columns, strict=True)))


def _negatives(rows: Vectors, anchors: Vectors, positives: list[list[dict]], size: int, low: int, high: int) -> pa.Table:
    """The best rows of other labels in this block between `low` and `high` percent of a positive."""
    width = max((len(p) for p in positives), default=1)
    ids, scores = np.zeros((len(positives), width), np.int64), np.full((len(positives), width), -1, np.int64)
    for i, own in enumerate(positives):
        for j, positive in enumerate(own):
            ids[i, j], scores[i, j] = positive["positive_id"], positive["positive_score"]
    # In whole numbers: low * positive <= 100 * negative <= high * positive.
    lower, upper = -((-low * scores) // 100), (high * scores) // 100
    found = best_in_windows(rows, anchors, lower.astype(float), upper.astype(float), size, lambda a, r: rows.labels[r] != anchors.labels[a])
    anchor, window, row, score = found
    return pa.table(
        {
            "anchor_id": anchors.ids[anchor], "positive_id": ids[anchor, window], "negative_id": rows.ids[row],
            "positive_score": scores[anchor, window], "negative_score": score.astype(np.int64),
        }
    )


def _nothing(columns: list[str]) -> pa.Table:
    return pa.table({c: pa.array([], pa.int64()) for c in columns})


def _in_blocks(rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], columns: list[str]) -> DataFrame:
    """Apply `search` to every block of rows with every block of anchors."""
    blocks = [max(1, -(-table.count() // size)) for table, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS))]
    row_block, anchor_block = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in blocks]
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.select("*", row_block.alias("row_block"), everywhere(blocks[1]).alias("anchor_block"))
    right = anchors.select("*", everywhere(blocks[0]).alias("row_block"), anchor_block.alias("anchor_block"))
    keys = ["row_block", "anchor_block"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, ", ".join(f"{c} long" for c in columns))


def _first(rows: DataFrame, keys: list[str], score: str, ident: str, size: int) -> DataFrame:
    """The `size` best of each group, with their `rank` from 1."""
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), ident)))
    return ranked.where(F.col("rank") <= size)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """Hard negatives for the rows of `vectors` (vec_id, embedding, label) that `is_anchor` names.

    A score is the inner product of two vectors in whole steps of 1 / SCALE. Each anchor has the
    `positives` best other rows of its label; with each go the `negatives` best rows of other
    labels that score from `low` to `high` percent of the positive. Ties go to smaller ids, and
    where there are fewer rows, all count. Columns: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.

    Rows without a label or vector, or with a null or non-finite component, take no part, nor do
    vectors longer than MAX_NORM, whose scores would not be exact. Shorter vectors count as if
    zeros followed. Of rows with one vec_id, the one with the least label and vector counts.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (x < float("inf")) & (x > -float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
    rows = usable.select("vec_id", "label", "embedding")
    asking = stored(usable.where(is_anchor).select("vec_id", "label", "embedding"), "anchors")
    width = max(1, rows.agg(F.max(F.size("embedding"))).first()[0] or 0)

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _nothing(POSITIVE_COLUMNS)
        return _positives(read_vectors(left, width), read_vectors(right, width), positives)

    best = _first(_in_blocks(rows, asking, find_positives, POSITIVE_COLUMNS), ["anchor_id"], "positive_score", "positive_id", positives)
    best = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    informed = stored(asking.join(best, "vec_id"), "anchors")

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _nothing(NEGATIVE_COLUMNS)
        anchors = read_vectors(right, width)
        own = dict(zip(right.column("vec_id").to_pylist(), right.column("positives").to_pylist(), strict=True))
        return _negatives(read_vectors(left, width), anchors, [own[i] for i in anchors.ids.tolist()], negatives, low, high)

    found = _in_blocks(rows, informed, find_negatives, NEGATIVE_COLUMNS)
    found = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return found.select("anchor_id", "positive_id", F.col("rank").cast("int"), "negative_id", "positive_score", "negative_score")
