"""Pit pricing on small races whose results are worked out by hand."""

import pytest

from lapwise.operators import pitloss

LAPS = "year int, gp string, driver string, lap_number int, lap_time_seconds double, pit_in_time double, pit_out_time double, track_status string"


def race(spark, laps, gp="Ring", driver="AAA"):
    """Laps as {number: (time, "in" | "out" | "", status)}."""
    rows = [
        (2024, gp, driver, n, t, 1.0 if pit == "in" else None, 1.0 if pit == "out" else None, status)
        for n, (t, pit, status) in laps.items()
    ]
    return spark.createDataFrame(rows, LAPS)


def one_stop(stop=10, last=20, status="1"):
    laps = {n: (80.0, "", "1") for n in range(1, last + 1)}
    laps[stop], laps[stop + 1] = (84.0, "in", status), (97.0, "out", "1")
    return laps


def priced(laps):
    stops = pitloss.green_stops(laps)
    return pitloss.stop_losses(stops, pitloss.stop_reference_pace(stops, pitloss.normal_laps(laps)))


def test_loss_is_excess_of_both_laps(spark):
    laps = race(spark, one_stop()).union(race(spark, one_stop(stop=11), driver="BBB"))
    assert [r.loss for r in priced(laps).collect()] == [21.0, 21.0]
    row = pitloss.pit_loss(priced(laps)).first()
    assert (row.n_stops, row.median_loss, row.sd_loss) == (2, 21.0, 0.0)


def test_only_green_pairs_are_stops(spark):
    assert pitloss.green_stops(race(spark, one_stop(status="4"))).count() == 0
    assert pitloss.green_stops(race(spark, one_stop(status=None))).count() == 0
    row = pitloss.green_stops(race(spark, one_stop())).first()
    assert (row.lap, row.in_lap_time, row.out_lap_time) == (10, 84.0, 97.0)


@pytest.mark.parametrize(("normal", "pace"), [([13, 14, 15, 26, 27, 28], 80.5), ([13, 14, 26, 27, 28], None)])
def test_reference_band_has_sharp_edges(spark, normal, pace):
    # The laps just outside of the band are far slower, so using one would show.
    times = {13: 200.0, 14: 79.0, 15: 80.0, 26: 81.0, 27: 82.0, 28: 200.0}
    laps = {n: (times[n], "", "1") for n in normal} | {20: (84.0, "in", "1"), 21: (97.0, "out", "1")}
    laps = race(spark, laps)
    found = pitloss.stop_reference_pace(pitloss.green_stops(laps), pitloss.normal_laps(laps)).collect()
    assert [(r.ref_pace, r.n_ref_laps) for r in found] == ([(pace, 4)] if pace else [])


def test_stops_on_odd_laps(spark):
    laps = {n: (80.0, "", "1") for n in range(1, 31)}
    # Two stops in a row, an out-lap that is missing, and one without a time for coming out.
    laps |= {10: (84.0, "in", "1"), 11: (97.0, "out", "1"), 20: (84.0, "in", "1"), 22: (97.0, "out", "1"), 25: (84.0, "in", "1")}
    del laps[21]
    both = race(spark, laps).selectExpr("year", "gp", "driver", "lap_number", "lap_time_seconds", "if(lap_number = 11, 2.0, pit_in_time) AS pit_in_time", "if(lap_number = 12, 3.0, pit_out_time) AS pit_out_time", "track_status")
    unnamed = both.selectExpr("year", "CAST(NULL AS string) AS gp", "driver", "lap_number", "lap_time_seconds", "pit_in_time", "pit_out_time", "track_status")
    found = sorted((r.gp or "", r.lap, r.in_lap_time, r.out_lap_time) for r in pitloss.green_stops(both.union(unnamed)).collect())
    assert found == [(gp, *stop) for gp in ("", "Ring") for stop in ((10, 84.0, 97.0), (11, 97.0, 80.0))]
    assert pitloss.green_stops(both.limit(0)).count() == 0


def test_laps_without_pit_activity_are_not_read_for_stops(spark, tmp_path):
    race(spark, one_stop()).write.parquet(str(tmp_path / "laps"))
    plan = pitloss.green_stops(spark.read.parquet(str(tmp_path / "laps")))._jdf.queryExecution().executedPlan().toString()
    assert "Or(IsNotNull(pit_in_time),IsNotNull(pit_out_time))" in plan


def test_normal_laps_leave_out_openers_pit_laps_and_flags(spark):
    laps = one_stop(stop=5, last=9) | {8: (80.0, "", "2"), 9: (80.0, "", None)}
    assert sorted(r.lap_number for r in pitloss.normal_laps(race(spark, laps)).collect()) == [3, 4, 7]


def test_cutoff_applies_only_where_one_is_listed(spark):
    laps = race(spark, one_stop()).union(race(spark, one_stop(), gp="Other")).union(race(spark, {1: (None, "", "1")}, gp="Third"))
    cutoffs = spark.createDataFrame([(2024, "Ring", 10), (2024, "Third", None)], "year int, gp string, pace_cutoff_lap int")
    left = pitloss.usable_laps(laps, cutoffs).groupBy("gp").count().collect()
    assert {r.gp: r["count"] for r in left} == {"Ring": 9, "Other": 20}


def test_retirement_in_the_pits_is_a_stop_made_but_not_priced(spark):
    laps = race(spark, {n: (80.0, "in" if n == 12 else "", "1") for n in range(1, 13)})
    assert pitloss.green_stops(laps).count() == 0
    assert [r.stops for r in pitloss.actual_stops(laps).collect()] == [[12]]


def test_race_length_counts_timed_laps_only(spark):
    laps = race(spark, {1: (80.0, "", "1"), 2: (150.0, "", "4"), 3: (None, "", "1")})
    assert [r.n_laps for r in pitloss.race_length(laps).collect()] == [2]


def test_stop_counts_and_median_laps(spark):
    actual = spark.createDataFrame(
        [(2024, "Ring", "AAA", [31]), (2024, "Ring", "BBB", [32]), (2024, "Ring", "CCC", [10, 40])],
        "year int, gp string, driver string, stops array<int>",
    )
    counts = {r.n_stops: r.drivers for r in pitloss.stop_count_distribution(actual).collect()}
    assert counts == {1: 2, 2: 1}
    medians = {r.n_stops: (r.median_laps, r.drivers) for r in pitloss.median_stop_laps(actual).collect()}
    assert medians == {1: ([31], 2), 2: ([10, 40], 1)}
