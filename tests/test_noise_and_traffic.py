"""Strategy confidence, tyre cliffs and traffic against simulations, dense fits and plain loops."""

import datetime as dt
import itertools
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapwise.operators import confidence, degradation

LOSS_SCHEMA = "year int, gp string, loss double"


@pytest.mark.parametrize("n", [1, 2, 7, 40, 3001])
def test_medians_drawn_again_spread_like_those_of_whole_samples(spark, n):
    rng = np.random.default_rng(n)
    losses = np.round(rng.normal(20, 3, n), 1)  # many ties in the largest
    row = confidence.middle_losses(spark.createDataFrame([(2023, "G", float(x)) for x in losses], LOSS_SCHEMA)).first()
    places, middle = np.array([(m.place, m.loss) for m in row.middle], float).T
    drawn = confidence.resampled_medians(middle, places, row.priced_stops, rng, 20_000)
    simulated = np.median(rng.choice(losses, (4000, n)), axis=1)
    for share in (0.05, 0.3, 0.5, 0.7, 0.95):
        at = np.quantile(simulated, share)
        assert (drawn <= at + 1e-9).mean() == pytest.approx((simulated <= at + 1e-9).mean(), abs=0.04)


def corrected_laps(seed, bend, slope_after):
    """Made-up laps that wear by 0.02 s a lap up to age `bend`."""
    rng = np.random.default_rng(seed)
    ages = [a for a in range(1, 21) if a != 13 for _ in range(rng.integers(3, 9))]
    return [(float(a), 90 + 0.02 * a + (slope_after - 0.02) * max(a - bend, 0) + rng.normal(0, 0.05)) for a in ages]


def test_tyre_cliffs_match_a_dense_fit_of_every_bend(spark):
    groups = {"SOFT": corrected_laps(1, 9, 0.3), "MEDIUM": corrected_laps(2, 9, 0.02), "HARD": [(a, 90.0 + a) for a in (1.0, 2, 3, 4, 5)]}
    rows = [(2023, "G", c, int(a), y) for c, laps in groups.items() for a, y in laps]
    corrected = spark.createDataFrame(rows, "year int, gp string, compound string, tyre_life int, corrected double")
    support = spark.createDataFrame([(2023, "G", c, True) for c in groups], "year int, gp string, compound string, supported boolean")
    curve = corrected.filter("tyre_life <> 17").select("year", "gp", "compound", "tyre_life").distinct()
    found = {r.compound: r for r in degradation.tyre_cliff(corrected, curve, support).collect()}
    assert set(found) == {"SOFT", "MEDIUM"} and found["SOFT"].is_cliff and found["SOFT"].cliff_age == 9
    for compound, row in found.items():
        x, y = np.array([lap for lap in groups[compound] if lap[0] != 17]).T
        ages, best = np.unique(x), None
        for k in ages[2:-3]:
            design = np.column_stack([np.ones(len(x)), x, np.maximum(x - k, 0)])
            beta = np.linalg.lstsq(design, y, rcond=None)[0]
            rss = ((y - design @ beta) ** 2).sum()
            if best is None or rss < best[0] - 1e-9:
                best = (rss, k, beta[1], beta[1] + beta[2], np.sqrt(np.linalg.inv(design.T @ design)[2, 2] * rss / (len(x) - 3)))
        assert (row.cliff_age, row.slope_before, row.slope_after, row.bend_se) == pytest.approx(best[1:], rel=1e-6) and row.laps == len(x)


def test_least_wear_is_that_of_every_split_of_the_laps():
    slopes = np.random.default_rng(4).normal(0.04, 0.05, (300, 3))
    slopes[:3] = [[0, 0, 0], [0.05, 0.05, 0.05], [0.1, 0, 0.1]]
    for tyres in [(0, 1), (0, 0, 2), (0, 1, 2)]:
        splits = [s for s in itertools.product(range(8, 35), repeat=len(tyres)) if sum(s) == 37]
        every = [sum(slopes[:, t] * n * (n + 1) / 2 for t, n in zip(tyres, split, strict=True)) for split in splits]
        assert np.allclose(confidence._least_wear_on(tyres, 37, slopes, 8), np.min(every, axis=0), atol=1e-9)
