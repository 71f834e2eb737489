"""Quality scores on made-up good and bad texts; all texts here are invented for the test."""

import random

import numpy as np
import pyarrow as pa

from lapwise.llm import quality

GOOD = [f"{a}{b}" for a in ("river", "stone", "light", "garden", "morning") for b in ("side", "work", "song", "fall", "walk")]


def good_text(seed, n=80):
    return " ".join(random.Random(seed).choices(GOOD, k=n)) + "."


def bad_text(seed, n=80):
    return " ".join(w.upper() + "!!" for w in random.Random(seed).choices(GOOD, k=n))


def labelled(spark, n=120):
    rows = [(i, good_text(i) if i % 3 else bad_text(i), int(i % 3 > 0)) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_held_out_texts_are_told_apart(spark):
    model = quality.train(labelled(spark), labelled(spark))
    texts = [good_text(1000 + i) for i in range(20)] + [bad_text(2000 + i) for i in range(20)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    found = {r.doc_id: r.score for r in quality.score(docs, model, ["doc_id"]).collect()}
    assert all(found[i] > 0.7 for i in range(20)) and all(found[i] < 0.3 for i in range(20, 40))


def test_odd_texts_get_a_score(spark):
    model = quality.train(labelled(spark), labelled(spark))
    texts = [None, "", " ", "é", "a" * 300_000, good_text(5, 40_000), bad_text(5, 40_000)]
    docs = spark.createDataFrame([(7, t) for t in texts], "doc_id long, text string")
    scores = [r.score for r in quality.score(docs, model, ["text"]).collect()]
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] and scores[5] > 0.7 and scores[6] < 0.3
    assert quality.score(docs.limit(0), model, ["doc_id"]).count() == 0


def test_without_both_labels_nothing_is_learned(spark):
    one_sided = labelled(spark).where("label = 1")
    assert quality.train(one_sided, one_sided) is None and quality.train(one_sided, one_sided.limit(0)) is None
    assert [r.score for r in quality.score(one_sided.limit(2), None, ["doc_id"]).collect()] == [0.5, 0.5]


def test_a_long_text_is_measured_to_its_end():
    measure = quality.sizes_with([bad_text(1, 3000).encode(), good_text(1, 3000).encode()])
    begin = good_text(3, 5000)
    (_, bad, good), (_, bad_after, good_after) = measure(pa.array([begin, begin + bad_text(4, 5000)]))
    assert bad > good and bad_after - bad < good_after - good


def test_the_curve_is_calibrated():
    rng = np.random.default_rng(1)
    x = np.column_stack([np.ones(20_000), rng.normal(size=20_000)])
    y = (rng.random(20_000) < quality.logistic(x @ [0.5, 2.0])).astype(float)
    assert np.allclose(quality.fit_curve(x, y), [0.5, 2.0], atol=0.1)
