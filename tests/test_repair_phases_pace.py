"""Filled-in stints, phases of pace and season rankings against plain versions."""

import itertools
import random

import numpy as np
import pytest

from lapwise.operators import pace, phases, repair

LAPS = "year int, gp string, driver string, lap_number int, stint int, compound string, tyre_life int, pit_in_time double, pit_out_time double"


def test_missing_tyre_data_comes_from_both_sides(spark):
    # (lap, stint, compound, age, in, out) and what stint, compound and age become.
    cases = [
        ((1, None, "UNKNOWN", None, None, None), (1, "SOFT", 3)),
        ((2, 1, "SOFT", 4, None, None), (1, "SOFT", 4)),
        ((3, None, None, None, None, None), (1, "SOFT", 5)),
        ((4, 1, "SOFT", 6, 9.0, None), (1, "SOFT", 6)),  # delivered values never change
        ((5, None, "TEST_UNKNOWN", None, None, 9.0), (2, "HARD", None)),
        ((6, 2, "HARD", None, None, None), (2, "HARD", None)),
        # Lap 7 is missing, so the run ends; next, both sides disagree on all but the age.
        ((8, 3, "HARD", 1, None, None), (3, "HARD", 1)),
        ((9, None, "UNKNOWN", None, None, None), (None, "UNKNOWN", 2)),
        ((10, 4, "SOFT", 3, None, None), (4, "SOFT", 3)),
        ((11, 4, None, 4, None, 9.0), (4, None, 4)),  # out of the pits: a run of its own
    ]
    rows = spark.createDataFrame([(2023, "G", "AAA", *lap) for lap, _ in cases], LAPS)
    once = repair.repaired_stints(rows)
    found = once.orderBy("lap_number").collect()
    assert [(r.stint, r.compound, r.tyre_life) for r in found] == [want for _, want in cases]
    assert [r.filled for r in found] == [3, 0, 3, 0, 2, 0, 0, 1, 0, 0]
    again = repair.repaired_stints(once.drop("filled"))
    assert again.filter("filled > 0").isEmpty() and again.drop("filled").exceptAll(once.drop("filled")).isEmpty()


def best_cuts(series, min_phase):
    steps = np.diff(series)
    spread = max(1.4826 * np.median(np.abs(steps - np.median(steps))) / 2**0.5, 0.15)
    ways = []
    for k in range(len(series) // min_phase):
        for cuts in itertools.combinations(range(min_phase, len(series) - min_phase + 1), k):
            parts = np.split(series, cuts)
            if min(map(len, parts)) >= min_phase:
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + len(parts) * 3 * spread**2 * np.log(len(series))
                ways.append((round(cost, 7), len(parts), [0, *cuts]))
    return min(ways)[2]


def test_phases_match_every_way_to_cut():
    for seed in range(60):
        rng = np.random.default_rng(seed)
        series = np.round(np.repeat(rng.normal(90, 1, 4), rng.integers(2, 8, 4)) + rng.normal(0, 0.1, 1), 2)
        series = series + np.round(rng.normal(0, 0.15, len(series)), 2) * (seed % 3 > 0)
        if len(series) >= 3:
            assert phases.steady_phases(series, 3) == best_cuts(series, 3), seed


def test_series_cut_together_keep_their_own_phases():
    pace = np.round(np.random.default_rng(5).normal(90, 0.2, (40, 14)), 2)
    pace[::2, 7:] += 2
    begins = phases.phase_begins(pace, 3)
    assert [np.flatnonzero(row).tolist() for row in begins] == [best_cuts(series, 3) for series in pace]


def test_a_planted_change_is_found_and_steady_laps_stay_whole(spark):
    rng = random.Random(1)
    laps = [(2023, "G", d, n + 10, 90 + rng.gauss(0, 0.05) + (d == "CUT" and n > 12) * 0.8) for d in ("CUT", "EVE") for n in range(1, 31)]
    laps += [(2023, "G", "FEW", n, 90.0) for n in range(4)]
    found = phases.race_phases(spark.createDataFrame(laps, "year int, gp string, driver string, lap_number int, pace double")).collect()
    got = sorted((r.driver, r.phase, r.start_lap, r.end_lap, r.laps) for r in found)
    assert got == [("CUT", 1, 11, 22, 12), ("CUT", 2, 23, 40, 18), ("EVE", 1, 11, 40, 30)]
    assert [r.change for r in sorted(found)][1] == pytest.approx(0.8, abs=0.05)


def test_season_pace_matches_a_dense_fit(spark):
    # Races 0-3 are linked in a row, 4 and 5 with each other, 6 with none; another season apart.
    entries = {0: "abc", 1: "cde", 2: "efg", 3: "gah", 4: "xy", 5: "yz", 6: "kl"}
    rng, laps = random.Random(7), []
    for year, race in itertools.product((2022, 2023), entries):
        for driver in entries[race]:
            laps += [(year, f"R{race}", driver, 80 + 3 * race + ord(driver) / 50 + rng.gauss(0, 0.3)) for _ in range(rng.randint(3, 30))]
    found = pace.season_driver_pace(spark.createDataFrame(laps, "year int, gp string, driver string, pace double")).collect()
    assert len(found) == 2 * len(set("".join(entries.values())))
    for year in (2022, 2023):
        own = [lap for lap in laps if lap[0] == year]
        drivers, races = sorted({lap[2] for lap in own}), sorted({lap[1] for lap in own})
        design = np.array([[lap[2] == d for d in drivers] + [lap[1] == r for r in races] for lap in own], float)
        effects = dict(zip(drivers, np.linalg.lstsq(design, np.array([lap[3] for lap in own]), rcond=None)[0]))
        for group in ("abcdefgh", "xyz", "kl"):
            mean = np.mean([effects[d] for d in group])
            for row in (r for r in found if r.year == year and r.driver in group):
                assert row.linked_group == group[0] and row.effect == pytest.approx(effects[row.driver] - mean, abs=1e-5)
                assert row.laps == sum(lap[2] == row.driver for lap in own)
