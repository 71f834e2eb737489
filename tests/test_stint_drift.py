"""Stint pace drift against a per-stint NumPy line fit."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from lapwise.operators import degradation
from lapwise.plans import jobs

COLUMNS = ["year", "gp", "driver", "stint", "compound", "tyre_life", "corrected"]


def brute_force(pdf: pd.DataFrame, min_laps: int = degradation.MIN_DRIFT_LAPS) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["tyre_life", "corrected"])
    rows = []
    for key, g in pdf.groupby(["year", "gp", "driver", "stint", "compound"]):
        if len(g) < min_laps or g["tyre_life"].nunique() < 2:
            continue
        slope = np.polyfit(g["tyre_life"].astype(float), g["corrected"].astype(float), 1)[0]
        rows.append((*key, len(g), slope))
    out = pd.DataFrame(rows, columns=["year", "gp", "driver", "stint", "compound", "laps", "drift"])
    out["drift_rank"] = (
        out.assign(_d=out["drift"].round(9)).groupby(["year", "gp", "compound"])["_d"].rank(method="min").astype(int)
    )
    return out.sort_values(["year", "gp", "driver", "stint"]).reset_index(drop=True)


def test_drift_on_built_rows(spark):
    rows = []
    # Two stints with slopes 0.5 and 0.25 on one compound (exact in binary, so ties are exact).
    rows += [(2024, "A", "AAA", 1, "SOFT", a, 90.0 + 0.5 * a) for a in range(1, 9)]
    rows += [(2024, "A", "BBB", 1, "SOFT", a, 91.0 + 0.25 * a) for a in range(1, 9)]
    # Same slope as BBB over other ages: the two share a rank.
    rows += [(2024, "A", "CCC", 2, "SOFT", a, 92.0 + 0.25 * a) for a in range(3, 10)]
    # Noisy stint on another compound, with a null age and a null time mixed in.
    rng = np.random.default_rng(7)
    rows += [(2024, "A", "AAA", 2, "HARD", a, 89.0 + 0.02 * a + float(rng.normal(0, 0.1))) for a in range(1, 12)]
    rows += [(2024, "A", "AAA", 2, "HARD", None, 95.0), (2024, "A", "AAA", 2, "HARD", 12, None)]
    # Too short, and a single tyre age: both have no drift.
    rows += [(2024, "A", "DDD", 1, "SOFT", a, 90.0) for a in range(1, 5)]
    rows += [(2024, "A", "EEE", 1, "MEDIUM", 4, 90.0 + i) for i in range(6)]
    # A second race with the same driver code stays separate.
    rows += [(2023, "B", "AAA", 1, "SOFT", a, 80.0 - 0.01 * a) for a in range(1, 7)]
    df = spark.createDataFrame(
        rows, "year int, gp string, driver string, stint int, compound string, tyre_life int, corrected double"
    )
    got = degradation.stint_pace_drift(df).orderBy("year", "gp", "driver", "stint").toPandas()
    want = brute_force(pd.DataFrame(rows, columns=COLUMNS))
    assert list(got["driver"]) == list(want["driver"])
    assert list(got["stint"]) == list(want["stint"])
    assert list(got["laps"]) == list(want["laps"])
    np.testing.assert_allclose(got["drift"], want["drift"], atol=1e-9)
    assert list(got["drift_rank"]) == list(want["drift_rank"])
    soft = got[(got["gp"] == "A") & (got["compound"] == "SOFT")].set_index("driver")
    assert soft.loc["AAA", "drift_rank"] == 3
    assert soft.loc["BBB", "drift_rank"] == soft.loc["CCC", "drift_rank"] == 1
    assert set(soft["stints_ranked"]) == {3}


def test_drift_matches_brute_force_on_tables(spark, sf001):
    dry = jobs.dry_of(spark, sf001)
    corrected = degradation.fuel_corrected_laps(dry, degradation.race_progress_fit(dry), extra=["stint"])
    pdf = corrected.select(*COLUMNS).toPandas()
    got = jobs.stint_pace_drift(spark, sf001).orderBy("year", "gp", "driver", "stint").toPandas()
    want = brute_force(pdf)
    assert len(got) == len(want) > 0
    assert (got[["year", "gp", "driver", "stint"]].to_numpy() == want[["year", "gp", "driver", "stint"]].to_numpy()).all()
    np.testing.assert_allclose(got["drift"], want["drift"], rtol=1e-7, atol=1e-9)
    # Every kept stint has enough laps and more than one tyre age.
    assert (got["laps"] >= degradation.MIN_DRIFT_LAPS).all()
    assert (got["last_age"] > got["first_age"]).all()
    assert got.filter(items=["drift_rank"]).min().iloc[0] == 1
    assert jobs.stint_pace_drift(spark, sf001).filter(F.col("drift_rank") > F.col("stints_ranked")).count() == 0
