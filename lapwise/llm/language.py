"""Identify the language of texts: first the language family, then the language within it.

Features are byte trigrams, hashed. Linear support vector machines, one for each pair of
classes, vote: a first set on families, then a set for each family on its languages.
Training takes a bounded number of texts; these, like all texts to be scored, are read whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.tables import crc_remainder, read_table
from lapwise.llm.word_hash import blocks, small_letters

#: Families of common languages by ISO 639-1 code; any other language is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
}
#: Training texts of one language and of all together, about.
SAMPLE_TEXTS, ALL_SAMPLE_TEXTS = 1000, 6000
FEATURES = 1 << 12
UNKNOWN = "und"


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A feature for each byte that begins a trigram of its text (else FEATURES), and the
    number of trigrams of each text. A-Z and the capitals of Latin-1 count as small letters."""
    wide = np.zeros(len(data) + 2, np.uint32)
    wide[:-2] = small_letters(data)
    feature = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77) ^ wide[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(20)
    lengths = np.diff(offsets)
    for back in (1, 2):
        feature[offsets[1:][lengths >= back] - back] = FEATURES
    return feature, np.maximum(lengths - 2, 0)


def _train_pair(one: np.ndarray, other: np.ndarray, steps: int = 100) -> tuple[np.ndarray, float]:
    """A linear support vector machine (squared hinge, accelerated gradient), positive for the
    rows of `one` and negative for those of `other`."""
    length = sum(0.5 * float(np.einsum("ij,ij->", x, x)) / len(x) for x in (one, other))
    rate = 1 / (2 * length + 2 + 1e-3)
    w, b = np.zeros(one.shape[1], np.float32), np.float32(0)
    ahead_w, ahead_b = w, b
    for step in range(steps):
        up = np.maximum(0, 1 - (one @ ahead_w + ahead_b)) * np.float32(0.5 / len(one))
        down = np.maximum(0, 1 + (other @ ahead_w + ahead_b)) * np.float32(0.5 / len(other))
        new_w = ahead_w + np.float32(rate) * (2 * (up @ one - down @ other) - np.float32(1e-3) * ahead_w)
        new_b = ahead_b + np.float32(rate) * 2 * (up.sum() - down.sum())
        onward = np.float32(step / (step + 3))
        ahead_w, ahead_b = new_w + onward * (new_w - w), new_b + onward * (new_b - b)
        w, b = new_w, new_b
    return w, float(b)


def _train_pairs(x: np.ndarray, names: np.ndarray) -> dict:
    """The classes among the sorted `names` and one machine for each pair of them."""
    classes, begins = np.unique(names, return_index=True)
    parts = np.split(x, begins[1:])
    pairs = [(i, j, *_train_pair(parts[i], parts[j])) for i, j in combinations(range(len(classes)), 2)]
    return {"classes": classes.tolist(), "pairs": pairs}


def trigram_shares(texts: pa.Array) -> np.ndarray:
    """One row per text: which share of its trigrams each feature has."""
    x = np.zeros((len(texts), FEATURES), np.float32)
    for first, data, offsets in blocks(texts):
        feature, counts = _trigrams(data, offsets)
        for i, (a, b, n) in enumerate(zip(offsets[:-1], offsets[1:], counts, strict=True), first):
            x[i] = np.bincount(feature[a:b], minlength=FEATURES + 1)[:FEATURES] / max(n, 1)
    return x


def train(shares: list[bytes], langs: list[str]) -> dict:
    """The family machines and, by family, the language machines, from texts' trigram shares.

    Texts are sorted by family and language, so that every class is a slice of one matrix
    and no machine needs a copy of its rows.
    """
    if not shares:
        return {"scale": np.ones(FEATURES + 1, np.float32), "families": {"classes": [], "pairs": []}, "languages": {}}
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    order = sorted(range(len(shares)), key=lambda i: (family_of.get(langs[i], f"={langs[i]}"), langs[i]))
    names = np.array([langs[i] for i in order], object)
    families = np.array([family_of.get(lang, f"={lang}") for lang in names], object)
    x = np.empty((len(shares), FEATURES), np.float32)
    for row, i in enumerate(order):
        x[row] = np.frombuffer(shares[i], np.float16)
    scale = (1 / np.sqrt(np.einsum("ij,ij->j", x, x) / len(x) * FEATURES + 1e-6)).astype(np.float32)
    x *= scale
    found, begins = np.unique(families, return_index=True)
    within = {f: _train_pairs(rows, own) for f, rows, own in zip(found.tolist(), np.split(x, begins[1:]), np.split(names, begins[1:]), strict=True)}
    return {"scale": np.append(scale, np.float32(0)), "families": _train_pairs(x, families), "languages": within}


def _vote(machines: dict, feature: np.ndarray, starts: np.ndarray, counts: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index of the class with most votes, ties by margin, and its narrowest margin."""
    n, classes = len(counts), len(machines["classes"])
    votes, narrow = np.zeros((n, classes)), np.full((n, classes), 4.0)
    for one, other, w, b in machines["pairs"]:
        weight = np.append(w, np.float32(0)) * scale
        margin = np.add.reduceat(weight[feature], starts, dtype=np.float64) / counts + b
        votes[:, one] += (margin > 0) + np.tanh(margin) / (4 * classes)
        votes[:, other] += (margin <= 0) - np.tanh(margin) / (4 * classes)
        narrow[:, one], narrow[:, other] = np.minimum(narrow[:, one], margin), np.minimum(narrow[:, other], -margin)
    best = votes.argmax(1)
    return best, narrow[np.arange(n), best]


def predict(model: dict, texts: pa.Array) -> tuple[list[str], list[float]]:
    """The language and a score from 0 to 1 for each text."""
    names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not model["families"]["classes"]:
        return names, scores.tolist()
    for first, data, offsets in blocks(texts):
        feature, counts = _trigrams(data, offsets)
        full = np.flatnonzero(np.diff(offsets))
        if not len(full):
            continue
        starts, counts = offsets[full], np.maximum(counts[full], 1)
        family, sure = _vote(model["families"], feature, starts, counts, model["scale"])
        for k, name in enumerate(model["families"]["classes"]):
            machines = model["languages"][name]
            if not (family == k).any():
                continue
            best, margin = _vote(machines, feature, starts, counts, model["scale"])
            for i in np.flatnonzero(family == k):
                names[first + full[i]] = machines["classes"][best[i]]
                scores[first + full[i]] = 1 / (1 + np.exp(-3 * min(sure[i], margin[i])))
    return names, scores.tolist()


def training_sample(docs: DataFrame, may_learn: Column) -> tuple[list[bytes], list[str]]:
    """Trigram shares (as 16-bit floats) and language of up to about SAMPLE_TEXTS texts of each
    language, fewer where there are many languages, picked by a hash of their id."""
    known = docs.where(may_learn & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = min(SAMPLE_TEXTS, ALL_SAMPLE_TEXTS / max(len(sizes), 1))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    picked = F.lit(False)
    for lang, n in sizes.items():
        picked |= (F.col("lang") == lang) & (place < int(min(1, each / n) * (1 << 20)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                shares = pa.array([row.tobytes() for row in trigram_shares(part["text"]).astype(np.float16)], pa.binary())
                yield pa.RecordBatch.from_arrays([part["lang"], shares], names=["lang", "shares"])

    rows = known.where(picked).select("text", "lang").mapInArrow(measure, "lang string, shares binary").toArrow()
    rows = rows.sort_by([("lang", "ascending"), ("shares", "ascending")])
    return rows["shares"].to_pylist(), rows["lang"].to_pylist()


def with_language(docs: DataFrame, model: dict) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` for every row of `docs`.

    A text that is null, empty or without any letter is `und` with score 0; so is every text
    where nothing was there to learn from. Equal texts get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = predict(shared.value, batch["text"])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"])

    # Texts without a letter go in as null, so the Python side needs no table of letters.
    letters = docs.select("doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return letters.mapInArrow(score, f"doc_id {id_type}, lang_pred string, score double")


def is_held_out() -> Column:
    """Documents that training never sees."""
    return crc_remainder("doc_id", 4) == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, sf_dir, "documents")
    found = with_language(docs, train(*training_sample(docs, ~is_held_out())))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """`docs` without the rows in which no language can be identified, and with the identified
    language as `lang`; all other columns stay as they are.

    The model learns from the rows' own language tags. Where they name no language to learn,
    every text with a letter stays with its tag. Rows are judged by their own text, so repeated
    ids do not matter.
    """
    shares, langs = training_sample(docs, ~is_held_out())
    if not set(langs) - {UNKNOWN}:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    shared = docs.sparkSession.sparkContext.broadcast(train(shares, langs))
    names, text, lang = docs.columns, docs.columns.index("text"), docs.columns.index("lang")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, has_letter = batch.columns
            found = predict(shared.value, pc.if_else(has_letter, columns[text], None))[0]
            columns[lang] = pa.array(found, pa.string())
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pc.not_equal(columns[lang], UNKNOWN))

    # The letters are looked for by Spark, so the Python side needs no table of them.
    return docs.select("*", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))).mapInArrow(judge, docs.schema)
