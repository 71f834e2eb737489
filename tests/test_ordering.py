"""Medians and ranks by ranges against pandas, and hand-worked odd groups."""

import numpy as np
import pandas as pd

from lapwise.operators.ordering import _range_counts, _range_of, group_medians, ranked

SCHEMA = "race string, age int, v double"


def test_medians_match_pandas_in_groups_of_all_sizes(spark):
    rng = np.random.default_rng(5)
    sizes = {"one": 1, "two": 2, "odd": 7, "hot": 4001, "ties": 1000}
    rows = [(g, None if g == "odd" else i % 2, float(v)) for g, n in sizes.items() for i, v in enumerate(rng.normal(90, 2, n))]
    rows = [(g, a, round(v) if g == "ties" else v) for g, a, v in rows]
    rows += [("hot", 0, None), ("unknown", 1, None), ("below", 0, -3.0), ("below", 0, 5.0), ("below", 0, -3.0002)]
    rows = [(g, a, None if v is None else float(v)) for g, a, v in rows]
    got = {(r.race, r.age): r.m for r in group_medians(spark.createDataFrame(rows, SCHEMA), ["race", "age"], "v", "m").collect()}
    frame = pd.DataFrame(rows, columns=["race", "age", "v"]).dropna(subset=["v"])
    want = {(g, None if pd.isna(a) else int(a)): m for (g, a), m in frame.groupby(["race", "age"], dropna=False)["v"].median().items()}
    assert got.keys() == want.keys() and ("unknown", 1) not in got
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_medians_of_no_rows(spark):
    assert group_medians(spark.createDataFrame([], SCHEMA), ["race"], "v", "m").count() == 0


def test_ranks_share_ties_and_cross_ranges(spark):
    values = [0.5, 0.1, 0.1, -2.0, 0.1001, None, 7.0]
    df = spark.createDataFrame([("a", i, v) for i, v in enumerate(values)] + [("b", 0, 3.0)], SCHEMA)
    got = {(r.race, r.age): (r.place, r.n) for r in ranked(df, ["race"], "v", "place", "n").collect()}
    assert got == {("a", 3): (1, 6), ("a", 1): (2, 6), ("a", 2): (2, 6), ("a", 4): (4, 6), ("a", 0): (5, 6), ("a", 6): (6, 6), ("b", 0): (1, 1)}


def test_median_of_many_values_counts_few_ranges(spark):
    values = spark.range(20000).selectExpr("'a' AS race", "90 + id / 10000 AS v")
    counts = _range_counts(values.withColumn("_range", _range_of("v")), ["race"])
    assert counts.count() <= 50
    assert group_medians(values, ["race"], "v", "m").first().m == 90.99995
