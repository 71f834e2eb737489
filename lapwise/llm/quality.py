"""Score texts for quality by how well they compress beside good and beside bad examples.

Two zstandard dictionaries hold what is typical of texts labelled good and of texts labelled
bad. A text is compressed with each, piece by piece, so that a long text cannot fall back on
its own beginning instead of the dictionary. The difference of the two sizes, over the larger
one, says which examples the text is like; how far it shrinks at all gives away text that only
repeats itself. A logistic curve, fitted on labelled texts that the dictionaries have not seen,
turns both numbers into the probability that a text is good.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.tables import crc_remainder, read_table, stored
from lapwise.llm.word_hash import blocks

#: Training texts of each label, about: half go into the dictionaries, half set the curve.
SAMPLE_TEXTS = 8000
#: Bytes of a dictionary, and at most how many pieces of texts it is made from.
DICTIONARY_BYTES, DICTIONARY_PIECES = 1 << 16, 6000
#: Bytes compressed at once.
PIECE = 2048
LEVEL = 3
#: Score from which on a text counts as good.
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Dictionaries of bad and good text, and the weights of the logistic curve."""

    bad: bytes
    good: bytes
    weights: np.ndarray


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(dictionary)
    held.precompute_compress(LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=held, write_content_size=False, write_dict_id=False)


def sizes_with(dictionaries: Iterable[bytes]) -> Callable[[pa.Array], np.ndarray]:
    """A function from texts to the bytes of each and its compressed size with each dictionary."""
    compressors = [_compressor(d) for d in dictionaries]

    def measure(texts: pa.Array) -> np.ndarray:
        found = np.zeros((len(texts), 1 + len(compressors)))
        for first, data, offsets in blocks(texts):
            view = memoryview(data)
            for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True), first):
                found[i, 0] = end - start
                for at in range(start, end, PIECE):
                    piece = view[at : min(at + PIECE, end)]
                    for k, compressor in enumerate(compressors, 1):
                        found[i, k] += len(compressor.compress(piece))
        return found

    return measure


def evidence(sizes: np.ndarray) -> np.ndarray:
    """Per text: one, the normalised difference of the sizes, and the log of the better ratio.

    An empty text has neither and gets zeros.
    """
    length, bad, good = sizes.T
    larger = np.maximum(np.maximum(bad, good), 1)
    ratio = np.log(np.maximum(np.minimum(bad, good), 1) / np.maximum(length, 1))
    return np.column_stack([np.ones(len(length)), (bad - good) / larger, np.where(length > 0, ratio, 0)])


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression of `y` on `x`, by Newton's method with halved steps."""

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.sum(np.logaddexp(0, z) - y * z) + ridge * w[1:] @ w[1:] / 2)

    penalty = np.diag([1e-6] + [ridge] * (x.shape[1] - 1))
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = logistic(x @ w)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-7:
            break
    return w


def _share(column: str, salt: int) -> Column:
    """A fixed number from 0 to 1 for each value of the column."""
    return F.pmod(F.xxhash64(F.lit(salt), F.col(column)), F.lit(1 << 30)) / float(1 << 30)


def _dictionary(texts: DataFrame) -> bytes:
    """What recurs in `texts`; pieces are drawn from all parts of them, in a fixed order."""
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE).cast("int"))
    pieces = texts.where("length(text) > 0").select("doc_id", "text", F.explode(starts).alias("at"))
    pieces = pieces.select(F.expr(f"substring(text, at * {PIECE} + 1, {PIECE})").alias("piece"), F.xxhash64("doc_id", "at").alias("order"))
    drawn = [r.piece.encode() for r in pieces.orderBy("order", "piece").limit(DICTIONARY_PIECES).collect()]
    whole = b"\n".join(drawn)
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, len(whole) // 4), drawn, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few examples to find what recurs: take them as they are
        return whole[:DICTIONARY_BYTES]


def train(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from `docs` (doc_id, text) and `labels` (doc_id, label: 1 good, 0 bad, else ignored).

    About SAMPLE_TEXTS whole texts of each label are used, picked by a hash of the id. Without
    texts of both labels on either side of the split there is nothing to tell apart: None.
    """
    labels = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    counts = {r["label"]: r["n"] for r in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2:
        return None
    share = {label: min(1.0, SAMPLE_TEXTS / n) for label, n in counts.items()}
    picked = labels.where(_share("doc_id", 1) < F.when(F.col("label") == 1, share[1]).otherwise(share[0]))
    # As few labels as were asked for, so they go to the texts and no other text is moved.
    texts = docs.where("text is not null").select("doc_id", "text")
    picked = stored(texts.join(F.broadcast(picked), "doc_id"), "labelled-texts")
    seen, unseen = picked.where(_share("doc_id", 2) < 0.5), picked.where(_share("doc_id", 2) >= 0.5)
    bad, good = [_dictionary(seen.where(F.col("label") == label)) for label in (0, 1)]
    if not bad or not good:
        return None

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = sizes_with([bad, good])
        for batch in batches:
            sizes = measure(batch["text"])
            yield pa.RecordBatch.from_arrays([batch["label"], *map(pa.array, sizes.T)], ["label", "length", "bad", "good"])

    rows = unseen.select("text", "label").mapInArrow(measured, "label int, length double, bad double, good double").toPandas()
    if rows["label"].nunique() < 2:
        return None
    rows = rows.sort_values(list(rows.columns))
    weights = fit_curve(evidence(rows[["length", "bad", "good"]].to_numpy()), rows["label"].to_numpy(float))
    return QualityModel(bad, good, weights)


def score(docs: DataFrame, model: QualityModel | None, keep: list[str]) -> DataFrame:
    """The columns `keep` of `docs`, and `score`: the probability that `text` is good.

    Every row is scored on its whole text; null counts as empty. An empty text has no evidence
    of its own and gets what the curve gives to none. Without a model all scores are 0.5.
    """
    chosen = docs.select(*keep, F.coalesce("text", F.lit("")).alias("scored text"))
    if model is None:
        return chosen.select(*keep, F.lit(0.5).alias("score"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = sizes_with([model.bad, model.good])
        for batch in batches:
            found = logistic(evidence(measure(batch.column(len(keep)))) @ model.weights)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*keep, "score"])

    schema = docs.select(*keep).withColumn("score", F.lit(0.5)).schema
    return chosen.mapInArrow(scored, schema)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning.

    Columns: doc_id, held_out, score (0 to 1, higher is better), predicted (1 from THRESHOLD on).
    """
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    known = labels.where(crc_remainder("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = score(docs, train(docs, known), ["doc_id"])
    return scored.select(
        "doc_id",
        (crc_remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
