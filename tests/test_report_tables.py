"""Report tables on hand-worked rows; each case would differ if its rule were changed."""

import pytest

from lapwise.operators import audit, calendar, degradation, strategy
from lapwise.sources import export
from lapwise.sources.schema import LAP_COLUMNS

RACE = (2023, "G")
SQL_LAPS = "year int, gp string, driver string, lap int, lap_time double, stint int, compound string, tyre_life int"
STINTS = "year int, gp string, compound string, driver string, stint int, laps_run long, median_time double, start_lap int"
RAW = "year int, gp string, driver string, lap_number int, compound string, tyre_life int, lap_time_seconds double"


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())


def test_profile_and_preview(spark):
    laps = [(2023, gp, d, n, "SOFT", n, 90.0) for gp, d, n in (("G", "B", 1), ("G", "A", 10), ("G", "A", 9), ("É", "A", 1))] + [(2022, "Z", "Z", 1, None, None, None)]
    laps = spark.createDataFrame(laps, RAW)
    profile = audit.dataset_profile(laps)
    assert rows(profile, "year", "gp", "laps", "total_rows", "n_columns", "n_races") == [(2022, "Z", 1, 5, 12, 3), (2023, "G", 3, 5, 12, 3), (2023, "É", 1, 5, 12, 3)]
    assert [(r.gp, r.driver, r.lap_number) for r in audit.preview_laps(laps, 4).collect()] == [("Z", "Z", 1), ("G", "A", 9), ("G", "A", 10), ("G", "B", 1)]
    assert audit.preview_laps(laps).count() == 5


def test_only_listed_races_are_taken_in_once(spark):
    laps = spark.createDataFrame([(2023, gp, "A", n, "SOFT", n, 90.0) for gp in ("G", "g", "H") for n in (1, 2)], RAW)
    events = spark.createDataFrame([(1, 2023, "G"), (2, 2023, "G"), (3, 2022, "H")], "event_id long, year int, gp string")
    assert rows(calendar.listed_laps(laps, events), "gp", "lap_number") == [("G", 1), ("G", 2)]
    assert rows(calendar.unlisted_races(laps, events), "gp", "laps") == [("H", 2), ("g", 2)]


def test_published_tables_can_be_queried_and_are_replaced(spark, tmp_path):
    frame = lambda n: spark.range(n).withColumnRenamed("id", "lap")
    for sizes in ((3, 2, 1), (1, 0, 4)):
        counts = export.publish_tables(spark, dict(zip(["laps", "stints", "pit_stops"], map(frame, sizes))), str(tmp_path / "out"))
        assert rows(counts, "table_name", "rows") == sorted(zip(["laps", "stints", "pit_stops"], sizes))
        assert spark.sql("SELECT count(*) AS n FROM laps").first().n == sizes[0]


def test_raw_age_curve_counts_untimed_laps(spark):
    timed = [(*RACE, d, 1, "SOFT", age, t) for age, times in ((1, (90.0, 92.0, None)), (2, (91.0, 95.0, 93.0)), (3, (90.0, 91.0)), (4, (None,) * 3)) for d, t in zip("ABC", times)]
    alone = [(*RACE, d, 1, "HARD", 1, 90.0) for d in "ABC"] + [(*RACE, d, 1, "WET", age, 90.0) for d in "ABC" for age in (1, 2)]
    found = degradation.raw_age_curve(spark.createDataFrame(timed + alone, RAW))
    assert rows(found, "compound", "tyre_life", "median_time", "laps") == [("SOFT", 1, 91.0, 3), ("SOFT", 2, 93.0, 3)]


def test_oldest_age_slope_views_and_fuel_range(spark):
    laps = spark.createDataFrame([(*RACE, "A", 1, c, age, 90.0) for c, age in (("SOFT", 3), ("SOFT", 17), ("HARD", 9))], RAW)
    assert rows(degradation.observed_max_age(laps), "compound", "max_age") == [("HARD", 9), ("SOFT", 17)]
    slopes = spark.createDataFrame([(*RACE, "SOFT", "raw", 0.01), (*RACE, "SOFT", "corrected", 0.05), (*RACE, "HARD", "raw", -0.02)], "year int, gp string, compound string, view string, slope double")
    assert {r.compound: (r.raw_slope, r.corrected_slope) for r in degradation.slope_comparison(slopes).collect()} == {"SOFT": (0.01, 0.05), "HARD": (-0.02, None)}
    naive = spark.createDataFrame([(0.5,), (None,), (-3.0,)], "b_fuel double")
    joint = spark.createDataFrame([("fuel", -0.0504), ("fuel", -0.0611), ("SOFT", 9.0)], "term string, estimate double")
    assert rows(degradation.fuel_spread(naive, joint), "spec", "min_fuel", "max_fuel") == [("A", -3.0, 0.5), ("B", -0.061, -0.05)]


def test_reported_rates_need_enough_stints_and_search_ignores_offsets(spark):
    fit = spark.createDataFrame([(*RACE, t, e, 0.0014) for t, e in (("SOFT", 0.05849), ("HARD", 0.04), ("fuel", -0.05))], "year int, gp string, term string, estimate double, se double")
    support = spark.createDataFrame([(*RACE, "SOFT", 5, True), (*RACE, "HARD", 4, False)], "year int, gp string, compound string, n_stints long, supported boolean")
    assert rows(degradation.degradation_rates(fit, support), "compound", "stints", "b_deg", "se") == [("SOFT", 5, 0.058, 0.001)]
    pace = spark.createDataFrame([(*RACE, "SOFT", 0.058, -0.4)], "year int, gp string, compound string, deg double, base double")
    assert rows(degradation.strategy_params(pace), "compound", "deg", "base") == [("SOFT", 0.058, 0.0)]


def test_model_plans_stand_beside_what_drivers_did(spark):
    key = "year int, gp string"
    best = [(*RACE, 1, [26], ["SOFT", "HARD"], 51.26), (*RACE, 2, [16, 39], ["SOFT", "HARD", "HARD"], 49.96), (2023, "One", 1, [30], ["MEDIUM", "HARD"], 60.0)]
    best = spark.createDataFrame(best, key + ", n_stops int, stops array<int>, compounds array<string>, cost double")
    preferred = spark.createDataFrame([(*RACE, 2)], key + ", preferred int")
    made = spark.createDataFrame([(*RACE, 2, 17)], key + ", n_stops int, drivers long")
    medians = spark.createDataFrame([(*RACE, 2, [15, 40])], key + ", n_stops int, median_laps array<int>")
    beyond = spark.createDataFrame([(*RACE, 1, True), (*RACE, 2, False)], key + ", n_stops int, extrapolates boolean")
    found = strategy.strategy_vs_actual(best, preferred, made, medians, beyond).orderBy("gp", "n_stops").collect()
    assert [tuple(r)[2:] for r in found] == [
        (1, "[26]", "S-H", 51.3, 0, "-", False, True), (2, "[16, 39]", "S-H-H", 50.0, 17, "[15, 40]", True, False), (1, "[30]", "M-H", 60.0, 0, "-", True, None)
    ]
    curve = spark.createDataFrame([(*RACE, 26, 51.26), (*RACE, 27, 51.5)], key + ", stop_lap int, cost double")
    assert strategy.two_stop_gap(best, curve).first().gap == pytest.approx(50.0 - 51.26)


def test_lap_columns_are_the_twelve_of_the_profile():
    assert len(LAP_COLUMNS) == 12
