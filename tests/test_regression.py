"""Grouped least squares against a dense solve of the full dummy-variable design."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapwise.functions.expressions import DRY_COMPOUNDS
from lapwise.operators import degradation
from lapwise.plans import jobs

RCOND = 1e-10


def dense_fit(x: pd.DataFrame, features: list[str], dummies: bool, drop_constant: bool = True):
    cols = {}
    if dummies:
        for d in sorted(x["driver"].unique()):
            cols[f"d_{d}"] = (x["driver"] == d).astype(float).to_numpy()
    for f in features:
        cols[f] = x[f].astype(float).to_numpy()
    if drop_constant:
        cols = {k: v for k, v in cols.items() if v.std() > 0}
    names = list(cols)
    X = np.column_stack([cols[k] for k in names])
    y = x["lap_time_seconds"].to_numpy()
    G = X.T @ X
    P = np.linalg.pinv(G, rcond=RCOND, hermitian=True)
    b = P @ X.T @ y
    rank = np.linalg.matrix_rank(X)
    rss = float(((y - X @ b) ** 2).sum())
    dof = len(y) - rank
    se = np.sqrt(np.diag(P) * rss / dof) if dof > 0 else [None] * len(names)
    return {n: (b[i], se[i]) for i, n in enumerate(names)}, rank < len(names)


@pytest.fixture(scope="module")
def dry_pdf(spark, sf01):
    dry = jobs.dry_of(spark, sf01)
    return dry.toPandas()


def test_race_progress_matches_dense_solve(spark, sf01, dry_pdf):
    got = jobs.race_progress_fit(spark, sf01).toPandas()
    x = dry_pdf.copy()
    for c in DRY_COMPOUNDS:
        x[c] = np.where(x["compound"] == c, x["tyre_life"], 0)
    x["fuel"] = x["lap_number"]
    checked = 0
    for (year, gp), grp in x.groupby(["year", "gp"]):
        coef, deficient = dense_fit(grp, ["fuel"] + DRY_COMPOUNDS, dummies=True)
        mine = got[(got.year == year) & (got.gp == gp)].set_index("term")
        terms = [t for t in coef if not t.startswith("d_")]
        assert sorted(mine.index) == sorted(terms)
        for t in terms:
            assert mine.loc[t, "estimate"] == pytest.approx(coef[t][0], rel=1e-6, abs=1e-6)
            assert mine.loc[t, "se"] == pytest.approx(coef[t][1], rel=1e-5, abs=1e-6)
            assert bool(mine.loc[t, "rank_deficient"]) == deficient
        checked += 1
    assert checked > 10


def test_singular_per_compound_fit_gives_minimum_norm(spark):
    # One stint where lap = age + 24 exactly, time 80 - 0.02 * age.
    ages = list(range(2, 28))
    rows = [
        (2023, "Test GP", "AAA", age + 24, 1, "SOFT", age, 80 - 0.02 * age) for age in ages
    ]
    df = spark.createDataFrame(
        rows, "year int, gp string, driver string, lap_number int, stint int, compound string, tyre_life int, lap_time_seconds double"
    )
    out = degradation.per_compound_fit(df).collect()
    assert len(out) == 1
    r = out[0]
    assert r.b_fuel == pytest.approx(3.322, abs=1e-3)
    assert r.b_deg == pytest.approx(-3.342, abs=1e-3)
    assert r.rank_deficient is True
    assert r.corr == pytest.approx(1.0)
    assert r.laps == 26 and r.stints == 1


def test_rank_deficient_race_uses_full_design(spark):
    # Two drivers, one dry compound, one stint each: age = lap - k per driver, so the
    # age column is collinear with lap and the driver columns.
    rows = []
    for drv, k, base in [("AAA", 3, 80.0), ("BBB", 5, 81.0)]:
        for lap in range(6, 30):
            age = lap - k
            rows.append((2023, "Test GP", drv, lap, 1, "MEDIUM", age, base - 0.05 * lap + 0.03 * age + 0.001 * (lap % 3)))
    df = spark.createDataFrame(
        rows, "year int, gp string, driver string, lap_number int, stint int, compound string, tyre_life int, lap_time_seconds double"
    )
    got = degradation.race_progress_fit(df).toPandas().set_index("term")
    x = df.toPandas()
    x["fuel"] = x["lap_number"]
    for c in DRY_COMPOUNDS:
        x[c] = np.where(x["compound"] == c, x["tyre_life"], 0)
    coef, deficient = dense_fit(x, ["fuel"] + DRY_COMPOUNDS, dummies=True)
    assert deficient
    assert bool(got["rank_deficient"].all())
    for t in ["fuel", "MEDIUM"]:
        assert got.loc[t, "estimate"] == pytest.approx(coef[t][0], rel=1e-6)
        assert got.loc[t, "se"] == pytest.approx(coef[t][1], rel=1e-4)


def test_stint_support_boundary(spark):
    rows = []
    for i in range(4):
        rows.append((2023, "G", f"D{i}", 10, 1, "SOFT", 3, 80.0))
    for i in range(5):
        rows.append((2023, "G", f"D{i}", 30, 2, "HARD", 3, 80.0))
    df = spark.createDataFrame(
        rows, "year int, gp string, driver string, lap_number int, stint int, compound string, tyre_life int, lap_time_seconds double"
    )
    got = {r.compound: (r.n_stints, r.supported) for r in degradation.stint_support(df).collect()}
    assert got == {"SOFT": (4, False), "HARD": (5, True)}


def test_compound_pace_fit_matches_dense_solve(spark, sf01, dry_pdf):
    got = jobs.compound_pace_fit(spark, sf01).toPandas()
    support = jobs.stint_support(spark, sf01).toPandas()
    x = dry_pdf.copy()
    x["fuel"] = x["lap_number"]
    checked = 0
    for (year, gp), grp in x.groupby(["year", "gp"]):
        sup = support[(support.year == year) & (support.gp == gp) & support.supported]["compound"].tolist()
        feats = ["fuel"]
        g = grp.copy()
        for c in DRY_COMPOUNDS:
            if c in sup:
                g[f"age_{c}"] = np.where(g["compound"] == c, g["tyre_life"], 0)
                feats.append(f"age_{c}")
        for c in ["SOFT", "MEDIUM"]:
            if c in sup:
                g[f"base_{c}"] = (g["compound"] == c).astype(float)
                feats.append(f"base_{c}")
        coef, deficient = dense_fit(g, feats, dummies=True)
        mine = got[(got.year == year) & (got.gp == gp)].set_index("compound")
        assert sorted(mine.index) == sorted(sup)
        for c in sup:
            assert mine.loc[c, "deg"] == pytest.approx(coef[f"age_{c}"][0], rel=1e-6, abs=1e-6)
            want_base = coef.get(f"base_{c}", (0.0, 0.0))
            assert mine.loc[c, "base"] == pytest.approx(want_base[0], rel=1e-6, abs=1e-6)
            assert mine.loc[c, "base_se"] == pytest.approx(want_base[1], rel=1e-5, abs=1e-6)
        checked += 1
    assert checked > 10


def test_thousands_of_drivers_in_one_race(spark):
    # Each driver runs three laps on each of two tyre sets: pace 80 - 0.05 * lap + 0.03 * age.
    laps = spark.range(5000 * 6).select(
        F.lit(2024).alias("year"),
        F.lit("Long GP").alias("gp"),
        F.concat(F.lit("E"), F.floor(F.col("id") / 6).cast("string")).alias("driver"),
        (F.col("id") % 6 + 3).cast("int").alias("lap_number"),
        F.lit("HARD").alias("compound"),
        (F.col("id") % 3 + 1).cast("int").alias("tyre_life"),
    )
    own = F.pmod(F.xxhash64("driver"), F.lit(1000)) / 1000
    dry = laps.withColumn("lap_time_seconds", 80 + own - 0.05 * F.col("lap_number") + 0.03 * F.col("tyre_life"))
    got = {r.term: r for r in degradation.race_progress_fit(dry).collect()}
    assert got["fuel"].estimate == pytest.approx(-0.05, abs=1e-9)
    assert got["HARD"].estimate == pytest.approx(0.03, abs=1e-9)
    assert got["HARD"].n == 30000 and not got["HARD"].rank_deficient


def test_compound_separation_uses_the_covariance_of_the_slopes(spark, sf01, dry_pdf):
    got = jobs.compound_separation(spark, sf01).toPandas()
    assert len(got) > 10
    for row in got.head(10).itertuples():
        x = dry_pdf[(dry_pdf.year == row.year) & (dry_pdf.gp == row.gp)].copy()
        # Refit with one slope for both compounds and one for how much the first wears more.
        age = {c: np.where(x["compound"] == c, x["tyre_life"], 0) for c in DRY_COMPOUNDS}
        x["fuel"], x["more"] = x["lap_number"], age[row.compound_a]
        x["both"] = age[row.compound_a] + age[row.compound_b]
        x["third"] = next(age[c] for c in DRY_COMPOUNDS if c not in (row.compound_a, row.compound_b))
        coef, deficient = dense_fit(x, ["fuel", "more", "both", "third"], dummies=True)
        if not deficient:
            assert row.difference == pytest.approx(coef["more"][0], rel=1e-6, abs=1e-6)
            assert row.se == pytest.approx(coef["more"][1], rel=1e-5, abs=1e-6)
            assert row.separated == (abs(row.difference) > 2 * row.se)


def test_compound_pace_fit_cleans_the_laps_once(spark, sf001):
    assert not any("lap_records" in f for f in jobs.compound_pace_fit(spark, sf001).inputFiles())
