"""Hard negatives against a brute-force search on small integer vectors."""

import numpy as np
from pyspark.sql import functions as F

from lapwise.llm import hard_negatives
from lapwise.llm.hard_negatives import SCALE, DimensionIndex

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def by_brute_force(rows, anchors, positives=5, negatives=3):
    """`rows` maps ids to labels and whole-number vectors."""
    found = set()
    for a in anchors:
        label, own = rows[a]
        scores = {i: sum(x * y for x, y in zip(own, v)) for i, (_, v) in rows.items()}
        ranked = sorted(rows, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if rows[i][0] == label and i != a][:positives]:
            fits = [i for i in ranked if rows[i][0] != label and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(a, p, k, n, scores[p], scores[n]) for k, n in enumerate(fits[:negatives], 1)}
    return found


def made_up_rows(seed, n, dims=6, labels=3, spread=4):
    rng = np.random.default_rng(seed)
    return {i: (int(rng.integers(labels)), [int(x) for x in rng.integers(-spread, spread + 3, dims)]) for i in range(n)}


def table(spark, rows):
    return spark.createDataFrame([(i, [x / SCALE for x in v], label, "x") for i, (label, v) in rows.items()], SCHEMA)


def mined(vectors, every=4):
    return [tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % every == 0).collect()]


def test_negatives_match_all_pairs_with_many_ties(spark, monkeypatch):
    rows = made_up_rows(1, 150) | {i: (i % 2, [3, 3, 3, 0, 0, 1]) for i in range(200, 260)}
    want = by_brute_force(rows, [i for i in rows if i % 4 == 0])
    found = mined(table(spark, rows))
    assert len(found) == len(want) and set(found) == want
    for name, size in (("BLOCK_ROWS", 20), ("BLOCK_ANCHORS", 15), ("SEARCH_ANCHORS", 4)):
        monkeypatch.setattr(hard_negatives, name, size)
    assert set(mined(table(spark, rows))) == want


def test_unusable_rows_take_no_part_and_repeats_count_once(spark):
    rows = made_up_rows(2, 40)
    odd = [(100, None, 1, ""), (104, [1.0, None], 1, ""), (108, [float("nan")] * 6, 1, ""), (112, [float("inf")] * 6, 1, ""),
           (116, [1.0] * 6, None, ""), (120, [1e30] * 6, 1, "")]
    vectors = table(spark, rows).union(table(spark, rows)).union(spark.createDataFrame(odd, SCHEMA))
    found = mined(vectors)
    want = by_brute_force(rows, range(0, 40, 4))
    assert len(found) == len(want) and set(found) == want


def test_small_tables(spark):
    assert mined(table(spark, {0: (1, [1])}).limit(0)) == []
    assert mined(table(spark, {1: (1, [1])})) == [] and mined(table(spark, {0: (1, [1])})) == []
    short_and_empty = {0: (1, [4, 4]), 1: (1, [5]), 2: (2, [4]), 3: (2, [])}
    assert mined(table(spark, short_and_empty)) == [(0, 1, 1, 2, 20, 16)]


def test_the_index_finds_every_pair_above_its_threshold():
    rng = np.random.default_rng(3)
    # Vectors of very different lengths, so that some have dimensions outside the index.
    rows = np.floor(rng.normal(size=(300, 12)) * rng.choice([1, 10, 200], (300, 1)))
    anchors = np.floor(rng.normal(size=(9, 12)) * 100)
    scores = rows @ anchors.T
    for share in (0.999, 0.9, 0.5):
        thresholds = np.quantile(scores, share, axis=0)
        anchor, row, found = DimensionIndex(rows).at_least(anchors, thresholds)
        assert set(zip(row.tolist(), anchor.tolist())) == set(zip(*[x.tolist() for x in np.nonzero(scores >= thresholds)]))
        assert (found == scores[row, anchor]).all()
