"""Score texts for toxicity with a linear classifier that learns from weak labels.

Many simple voters each speak up for some texts: lexicon voters for a word or word beginning
that toxic examples use far more often than others, pattern voters for shouting. The label
that a person gave is one more voter. A generative model estimates, by expectation
maximisation, how often each voter speaks up in toxic and in other texts, and how much voters
repeat each other; how often they speak up, alone and together, is counted over the whole
corpus. The model gives every training text a probability of being toxic. A logistic regression
learns these probabilities from the texts' words, so it works for any text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.llm.tables import crc_remainder, read_table
from lapwise.llm.word_hash import blocks, byte_values, small_letters, word_beginnings

#: Labelled training texts at most, by label.
SAMPLE_TEXTS = {"1": 2000, "0": 3000}
#: Lexicon voters at most, and the words and word beginnings that the classifier weighs.
VOTERS, FEATURES = 300, 4000
#: Bytes of the word beginnings; languages that inflect or compound vary the rest.
BEGINNINGS = (4, 5, 6)
#: Score from which on a text counts as toxic.
THRESHOLD = 0.7

_NOT_LETTERS = bytes(b for b in range(128) if not chr(b).isalpha())


def text_features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For blocks of texts: the first text's index, their number, and pairs of text and
    hashed word or word beginning."""
    values = byte_values(_NOT_LETTERS)
    for first, data, offsets in blocks(texts):
        found, owners = word_beginnings(small_letters(data), offsets, values, BEGINNINGS)
        yield first, len(offsets) - 1, owners, found


def _shouts(text: str) -> bool:
    """Pattern voter: mostly capitals."""
    return len(text) > 20 and sum(map(str.isupper, text)) > 0.5 * len(text)


def _insists(text: str) -> bool:
    """Pattern voter: strings of exclamation marks."""
    return text.count("!!") > 2


def _presence(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text and feature."""
    pairs = [np.unique(np.rec.fromarrays([owners + first, found], names="text,feature")) for first, _, owners, found in text_features(pa.array(texts, pa.large_string()))]
    pairs = np.concatenate(pairs)
    return pairs["text"], pairs["feature"]


def _matrix(text: np.ndarray, feature: np.ndarray, chosen: np.ndarray, n: int) -> np.ndarray:
    """Which of n texts has which of the sorted `chosen` features."""
    at = np.minimum(np.searchsorted(chosen, feature), len(chosen) - 1)
    held = chosen[at] == feature
    found = np.zeros((n, len(chosen)), np.float32)
    found[text[held], at[held]] = 1
    return found


def _pattern_votes(texts: list[str]) -> np.ndarray:
    return np.array([[_shouts(t), _insists(t)] for t in texts], np.float32).reshape(-1, 2)


def _lexicon_votes(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """Which of the texts has which of the sorted features of `lexicon`."""
    votes, maybe = np.zeros((len(texts), len(lexicon)), np.float32), np.zeros(1 << 16, bool)
    maybe[lexicon & np.uint64(0xFFFF)] = True
    for first, _, owners, found in text_features(texts) if len(lexicon) else ():
        likely = maybe[found & np.uint64(0xFFFF)]
        owners, found = owners[likely], found[likely]
        at = np.minimum(np.searchsorted(lexicon, found), len(lexicon) - 1)
        held = lexicon[at] == found
        votes[first + owners[held], at[held]] = 1
    return votes


def corpus_votes(docs: DataFrame, lexicon: np.ndarray) -> np.ndarray:
    """How many texts of `docs` each pair of voters speaks up for, and each voter by itself on the
    diagonal; the last line and column count texts. Whole texts of all rows are read."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(lexicon) + 3,) * 2)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                texts = batch["text"].slice(at, 1000)
                patterns = _pattern_votes([t or "" for t in texts.to_pylist()])
                votes = np.concatenate([_lexicon_votes(texts, lexicon), patterns, np.ones((len(texts), 1), np.float32)], 1)
                total += votes.T @ votes
        one, other = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(other), pa.array(total[one, other])], names=["one", "other", "n"])

    # One row for each pair of voters comes back, however large the corpus is.
    pairs = docs.select("text").mapInArrow(count, "one long, other long, n double").groupBy("one", "other").agg(F.sum("n").alias("n"))
    together = np.zeros((len(lexicon) + 3,) * 2)
    for one, other, n in pairs.collect():
        together[one, other] = n
    return together


def posterior_labels(votes: np.ndarray, labels: np.ndarray, together: np.ndarray, rounds: int = 15) -> np.ndarray:
    """The probability of each labelled text being toxic, from votes and labels (0 or 1).

    `together` is what `corpus_votes` counts. The corpus is a mixture of toxic and other texts,
    so its votes tell how often voters are wrong, and how much they repeat each other.
    """
    n, spoken = together[-1, -1], together[:-1, -1] / max(together[-1, -1], 1)
    toxic = labels.astype(float)
    for _ in range(rounds):
        n1, n0 = toxic.sum(), (1 - toxic).sum()
        in_toxic = (toxic @ votes + 0.5) / (n1 + 1)
        in_other = ((1 - toxic) @ votes + 0.5) / (n0 + 1)
        apart = in_toxic - in_other
        share = float(np.clip(apart @ (spoken - in_other) / max(apart @ apart, 1e-12), 0, 0.9))
        others = n * np.maximum(spoken - share * in_toxic, 0)
        in_other = np.minimum(((1 - toxic) @ votes + others + 0.5) / (n0 + n * (1 - share) + 1), 0.99)
        # What two voters share beyond what the kind of text explains.
        rest = together[:-1, :-1] / max(n, 1) - share * np.outer(in_toxic, in_toxic) - (1 - share) * np.outer(in_other, in_other)
        spread = np.sqrt(np.maximum(np.diag(rest), 1e-12))
        repeated = np.clip(rest / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(repeated, 1)
        repeated[repeated < 0.1] = 0
        # Voters that say the same share one voice.
        weight = 1 / repeated.sum(1)
        odds = votes @ (weight * np.log(in_toxic / in_other)) + (1 - votes) @ (weight * np.log((1 - in_toxic) / (1 - in_other)))
        right = np.clip([toxic @ labels / max(n1, 1), (1 - toxic) @ labels / max(n0, 1)], 0.02, 0.98)
        odds += np.where(labels > 0, np.log(right[0] / right[1]), np.log((1 - right[0]) / (1 - right[1])))
        toxic = 1 / (1 + np.exp(-np.clip(odds + np.log(n1 / n0), -30, 30)))
    return toxic


def train(docs: DataFrame, labels: DataFrame, may_learn: Column) -> dict:
    """The classifier's features, sorted, with their weights, and its constant.

    `labels` has `doc_id` and `toxic` (1 or 0, others ignored); only labels of documents that
    `may_learn` are used. Without both kinds of labels, every text scores 0.
    """
    nothing = {"features": np.zeros(1, np.uint64), "weights": np.zeros(1), "constant": -30.0}
    texts, marks = training_sample(docs, labels, may_learn)
    if not (marks == 1).any() or not (marks == 0).any():
        return nothing
    text, feature = _presence(texts)
    known, column = np.unique(feature, return_inverse=True)
    n1, n0 = (marks == 1).sum(), (marks == 0).sum()
    in_toxic = np.bincount(column, marks[text] == 1, len(known))
    in_other = np.bincount(column, marks[text] == 0, len(known))
    contrast = np.log((in_toxic + 0.5) / (n1 + 1)) - np.log((in_other + 0.5) / (n0 + 1))
    telling = in_toxic * contrast
    speaks = np.flatnonzero((in_toxic >= 3) & (contrast > np.log(8)))
    lexicon = np.sort(known[speaks[np.argsort(-telling[speaks], kind="stable")][:VOTERS]])
    votes = [_matrix(text, feature, lexicon, len(texts))] if len(lexicon) else []
    goal = posterior_labels(np.concatenate([*votes, _pattern_votes(texts)], 1).astype(np.float64), marks, corpus_votes(docs, lexicon))

    often = np.flatnonzero(in_toxic + in_other >= 3)
    chosen = np.sort(known[often[np.argsort(-np.abs(contrast[often]) * np.sqrt(in_toxic[often] + in_other[often]), kind="stable")][:FEATURES]])
    if not len(chosen):
        return nothing
    x = _matrix(text, feature, chosen, len(texts))
    share = np.where(goal > 0.5, 0.5 / max((goal > 0.5).sum(), 1), 0.5 / max((goal <= 0.5).sum(), 1)).astype(np.float32)
    weights, constant = np.zeros(len(chosen), np.float32), np.float32(0)
    mean_square, step_w = np.full(len(chosen), 1e-8, np.float32), np.zeros(len(chosen), np.float32)
    for step in range(300):
        miss = share * (goal - 1 / (1 + np.exp(-np.clip(x @ weights + constant, -30, 30)))).astype(np.float32)
        slope = x.T @ miss - 1e-4 * weights
        step_w = 0.9 * step_w + 0.1 * slope
        mean_square = 0.99 * mean_square + 0.01 * slope**2
        weights = weights + 0.05 * step_w / (np.sqrt(mean_square) + 1e-5)
        # Only words that speak for toxicity count: a long clean text cannot outweigh abuse.
        weights = np.maximum(weights, 0)
        constant = constant + np.float32(2) * miss.sum()
    kept = weights > 0.05
    if not kept.any():
        return nothing
    return {"features": chosen[kept], "weights": weights[kept].astype(np.float64), "constant": float(constant)}


def predict(model: dict, texts: pa.Array) -> np.ndarray:
    """A score from 0 to 1 for each text; each distinct word of a text counts once."""
    scores = np.full(len(texts), model["constant"])
    features, short = model["features"], np.zeros(1 << 16, bool)
    short[features & np.uint64(0xFFFF)] = True
    for first, n, owners, found in text_features(texts):
        maybe = short[found & np.uint64(0xFFFF)]
        owners, found = owners[maybe], found[maybe]
        at = np.minimum(np.searchsorted(features, found), len(features) - 1)
        held = features[at] == found
        pair = np.unique(owners[held] * len(features) + at[held])
        scores[first : first + n] += np.bincount(pair // len(features), model["weights"][pair % len(features)], n)
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def training_sample(docs: DataFrame, labels: DataFrame, may_learn: Column) -> tuple[list[str], np.ndarray]:
    """Up to about SAMPLE_TEXTS whole texts of each label, picked by a hash of their id."""
    marks = labels.where(F.col("toxic").isin(0, 1) & may_learn).groupBy("doc_id").agg(F.min("toxic").cast("string").alias("mark"))
    sizes = {r["mark"]: r["n"] for r in marks.groupBy("mark").agg(F.count("*").alias("n")).collect()}
    place, picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)), F.lit(False)
    for mark, n in sizes.items():
        picked |= (F.col("mark") == mark) & (place < int(min(1, SAMPLE_TEXTS[mark] / n) * (1 << 20)))
    # The sample has a bounded number of ids, so it may go to every executor.
    texts = docs.where("text is not null").select("doc_id", "text")
    rows = texts.join(F.broadcast(marks.where(picked)), "doc_id").toArrow().sort_by("doc_id")
    return rows["text"].to_pylist(), np.array([float(m) for m in rows["mark"].to_pylist()])


def score_toxicity(docs: DataFrame, model: dict) -> DataFrame:
    """`doc_id` and `score` for every row of `docs`; a null text scores as an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(predict(shared.value, batch["text"]), pa.float64())], names=["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double")


def is_held_out() -> Column:
    """Documents whose labels training never sees."""
    return crc_remainder("doc_id", 3) == 1


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = read_table(spark, sf_dir, "documents")
    scored = score_toxicity(docs, train(docs, read_table(spark, sf_dir, "labels"), ~is_held_out()))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
