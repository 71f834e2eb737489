"""Reports on tyre wear, on rows whose results are worked out by hand."""

import pytest

from lapwise.operators import degradation
from lapwise.sources.workspace import stored

RACE = (2024, "Ring")
KEY = "year int, gp string, "


def table(spark, rows, columns):
    return spark.createDataFrame([(*RACE, *r) for r in rows], KEY + columns)


def test_matrix_and_excluded_compounds(spark):
    races = spark.createDataFrame([RACE, (2023, "Ring")], "year int, gp string")
    slopes = table(spark, [("SOFT", 0.1), ("HARD", 0.02)], "compound string, slope double")
    matrix = {r.year: (r.soft, r.medium, r.hard) for r in degradation.degradation_matrix(races, slopes).collect()}
    assert matrix == {2024: (0.1, None, 0.02), 2023: (None, None, None)}
    excluded = sorted((r.year, r.compound) for r in degradation.excluded_compounds(races, slopes).collect())
    assert excluded == [(2023, "HARD"), (2023, "MEDIUM"), (2023, "SOFT"), (2024, "MEDIUM")]


def test_offsets_without_an_error_do_not_count(spark):
    pace = table(spark, [("SOFT", -0.8, 0.2), ("MEDIUM", 0.3, 0.1), ("HARD", 0.0, 0.0)], "compound string, base double, base_se double")
    row = degradation.offset_significance(pace).first()
    assert row.max_ratio == pytest.approx(4.0) and row.n_offsets == 2


def test_fuel_correction_brings_drivers_to_the_race_median(spark):
    laps = [(d, n, "SOFT", n, first - n) for d, first in (("AAA", 100.0), ("BBB", 102.0)) for n in (1, 2, 3)]
    dry = table(spark, laps, "driver string, lap_number int, compound string, tyre_life int, lap_time_seconds double")
    fit = table(spark, [("fuel", -1.0), ("SOFT", 9.0)], "term string, estimate double")
    assert [r.corrected for r in degradation.fuel_corrected_laps(dry, fit).collect()] == [101.0] * 6


def test_curves_need_five_points_for_a_slope(spark):
    points = [("SOFT", age, 80 + 0.1 * age, "raw") for age in range(1, 6)] + [("HARD", age, 80.0, "raw") for age in range(1, 5)]
    curves = table(spark, points, "compound string, tyre_life int, median_time double, view string")
    (row,) = degradation.curve_slopes(curves).collect()
    assert (row.compound, row.slope, row.points) == ("SOFT", 0.1, 5)
    assert (row.fit_start, row.fit_end) == (pytest.approx(80.1), pytest.approx(80.5))


def test_corrected_curve_needs_three_laps_and_drivers(spark):
    laps = [("SOFT", 1, "AAA", 80.0), ("SOFT", 1, "BBB", 83.0), ("SOFT", 1, "CCC", 81.0), ("SOFT", 2, "AAA", 80.0), ("SOFT", 2, "AAA", 80.0), ("SOFT", 2, "BBB", 80.0)]
    corrected = table(spark, laps, "compound string, tyre_life int, driver string, corrected double")
    found = [(r.tyre_life, r.median_time, r.laps, r.drivers) for r in degradation.corrected_age_curve(corrected).collect()]
    assert found == [(1, 81.0, 3, 3)]


@pytest.mark.parametrize("approximate", [False, True])
def test_medians_of_an_age_curve_are_not_kept_by_driver(spark, approximate):
    laps = [(2023, "G", f"D{i % 4}", "SOFT", 5, 90.0 + i) for i in range(9)] + [(2023, "G", "D1", "SOFT", 6, 80.0)] * 4
    curve = degradation.age_curve(spark.createDataFrame(laps, "year int, gp string, driver string, compound string, tyre_life int, lap_time_seconds double"), approximate=approximate)
    assert [tuple(r) for r in curve.collect()] == [(2023, "G", "SOFT", 5, 94.0, 9, 4)]
    plan = curve._jdf.queryExecution().optimizedPlan().toString()
    medians = [line for line in plan.splitlines() if "Aggregate" in line and ("median(" in line or "percentile" in line)]
    assert medians and not any("driver" in line for line in medians)


def test_curve_points_come_from_one_shuffle_of_the_laps(spark):
    times = {"AAA": [80.0, 81.0], "BBB": [83.5], "CCC": [90.0, None]}
    laps = [(driver, "SOFT", 4, t) for driver, values in times.items() for t in values]
    laps += [("AAA", "SOFT", 5, 80.0), ("AAA", "SOFT", 5, 81.0), ("BBB", "SOFT", 5, 82.0)]
    corrected = table(spark, laps, "driver string, compound string, tyre_life int, corrected double")
    curve = degradation.corrected_age_curve(corrected)
    assert curve._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [(r.tyre_life, r.median_time, r.laps, r.drivers) for r in curve.collect()] == [(4, 82.25, 5, 3)]


def test_fuel_correction_does_not_shuffle_laps_by_race(spark):
    dry = table(spark, [("AAA", 1, "SOFT", 1, 99.0)], "driver string, lap_number int, compound string, tyre_life int, lap_time_seconds double")
    fit = spark.createDataFrame([(*RACE, "fuel", -1.0)], KEY + "term string, estimate double")
    plan = degradation.fuel_corrected_laps(dry, stored(fit, "fit"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
