"""Cleaning and the SQL table layer against the reference SQL."""

import pytest

from lapwise.operators import cleaning
from lapwise.plans import jobs, reference_sql as ref
from lapwise.sources.schema import LAP_COLUMNS, LAP_SCHEMA
from tests.compare import check_job

# Jobs whose outputs are rounded compare within one unit of the last digit.
CASES = [
    ("wet_onset", jobs.wet_onset, ref.WET_ONSET_SQL),
    ("clean_laps", jobs.clean_laps_of, ref.CLEAN_LAPS_SQL),
    ("stint_outlier_scores", jobs.stint_outlier_scores, ref.STINT_OUTLIER_SCORES_SQL),
    ("cleaning_funnel", jobs.cleaning_funnel, ref.CLEANING_FUNNEL_SQL),
    ("wet_cut_report", jobs.wet_cut_report, ref.WET_CUT_REPORT_SQL),
    ("laps_table", jobs.laps_table, ref.LAPS_TABLE_SQL),
    ("stints_table", jobs.stints_table, ref.STINTS_TABLE_SQL),
    ("pit_stops_table", jobs.pit_stops_table, ref.PIT_STOPS_TABLE_SQL),
    ("supported_compounds", jobs.supported_compounds, ref.SUPPORTED_COMPOUNDS_SQL),
    ("undercut_gain", jobs.undercut_gain, ref.UNDERCUT_GAIN_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf01, name, job, sql):
    check_job(job(spark, sf01), sql, sf01, tol=1e-6, atol=0.0011)


def test_driver_strategy_summary(spark, sf01):
    check_job(
        jobs.driver_strategy_summary(spark, sf01), ref.DRIVER_STRATEGY_SUMMARY_SQL, sf01, ordered=True
    )


def test_laps_are_not_shuffled_by_race_to_find_the_rain_cut(spark):
    # Rows without statistics: Spark cannot know that there are only a few races.
    rows = [(2024, "A", "VER", n, 1, "SOFT" if n < 20 else "WET", n, 90.0 + n / 10, "1") for n in range(1, 30)]
    columns = "year int, gp string, driver string, lap_number int, stint int, compound string, tyre_life int, lap_time_seconds double, track_status string"
    laps = spark.createDataFrame(rows, columns).selectExpr("*", *[f"CAST(NULL AS {LAP_SCHEMA[c].dataType.simpleString()}) AS {c}" for c in LAP_COLUMNS if c not in columns.replace(",", "").split()])
    clean = cleaning.clean_laps(laps)
    assert sorted(r.lap_number for r in clean.collect()) == list(range(3, 19))
    assert "SortMergeJoin" not in clean._jdf.queryExecution().executedPlan().toString()


def test_wet_onset_reads_only_laps_that_can_decide_it(spark):
    # Lap 5 was taken for a wet one at first; race B stayed dry.
    rows = [("A", 4, "SOFT", 1), ("A", 5, "WET", 1), ("A", 5, "SOFT", 2), ("A", 6, "WET", 1), ("B", 7, "SOFT", 1)]
    records = spark.createDataFrame(rows, "gp string, lap_number int, compound string, minute int").selectExpr(
        "2024 AS year", "*", "'VER' AS driver", "timestamp_seconds(60 * minute) AS received_at"
    )
    assert sorted(r.lap_number for r in cleaning.records_from_first_wet(records).collect()) == [5, 5, 6]
    assert [(r.gp, r.onset) for r in jobs.onset_of(records).collect()] == [("A", 6)]
