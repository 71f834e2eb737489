"""The landing jobs on small delivered tables that change between runs; all records are made up."""

import datetime as dt

from lapwise.operators import degradation
from lapwise.plans import jobs
from lapwise.sources import landing
from lapwise.sources.schema import LANDED_COLUMNS, LAP_RECORD_SCHEMA
from lapwise.sources.workspace import output_path
from tests.test_landing_streaming import record


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, LAP_RECORD_SCHEMA).write.mode("overwrite").parquet(f"{folder}/lap_records.parquet")


def landed(df):
    assert df.columns == LANDED_COLUMNS
    return {r.lap_number: (r.lap_time_seconds, r.n_versions) for r in df.collect()}


def test_landing_again_replaces_laps_and_rejected_records(spark, tmp_path):
    base = str(tmp_path)
    deliver(spark, base, [record(3, 1, 80.5), record(3, 4, 80.7), record(4, 1, 81.0), record(5, 1, 80.5, text="garbage")])
    assert landed(jobs.land_lap_records(spark, base)) == {3: (80.7, 2), 4: (81.0, 1)}
    quarantine = output_path(spark, "lap_table", base) + "_quarantine"
    assert [r.reason for r in spark.read.parquet(quarantine).collect()] == ["unparsable_lap_time"]
    deliver(spark, base, [record(3, 1, 80.5), record(6, 2, 82.0)])
    assert landed(jobs.land_lap_records(spark, base)) == {3: (80.5, 1), 6: (82.0, 1)}
    assert spark.read.parquet(quarantine).count() == 0


def test_merging_from_any_time_on_gives_the_same_table(spark, tmp_path):
    base = str(tmp_path)
    rows = [record(3, 1, 80.5), record(3, 4, 80.7), record(4, 2, 81.0), record(4, 2, 81.0), record(5, 9, 82.0)]
    deliver(spark, base, rows)
    want = landing.latest_versions(landing.valid_records(spark.createDataFrame(rows, LAP_RECORD_SCHEMA))).select(*LANDED_COLUMNS)
    for minute in (None, 0, 3, 30):
        at = None if minute is None else dt.datetime(2023, 5, 1, 13, minute)
        assert landed(jobs.incremental_lap_merge(spark, base, received_from=at)) == landed(want)


def test_an_offset_without_spare_laps_has_no_known_error(spark):
    # Four laps, as many as the fit has terms: one driver, fuel, one slope and one offset.
    rows = [(2023, "G", "AAA", n, 90.0 + x, c, a) for n, x, c, a in ((3, 0.0, "SOFT", 1), (4, 0.9, "SOFT", 2), (6, 25.0, "HARD", 4), (9, 25.5, "HARD", 4))]
    dry = spark.createDataFrame(rows, "year int, gp string, driver string, lap_number int, lap_time_seconds double, compound string, tyre_life int")
    support = spark.createDataFrame([(2023, "G", c, 5, True) for c in ("SOFT", "HARD")], "year int, gp string, compound string, n_stints long, supported boolean")
    found = {r.compound: r for r in degradation.compound_pace_fit(dry, support).collect()}
    assert found["SOFT"].base != 0 and found["SOFT"].base_se is None and found["SOFT"].deg_se is None
    assert found["HARD"].base == 0 and found["HARD"].base_se == 0


def test_live_pit_loss_pairs_stops_once_and_equals_the_batch_result(spark, sf001, monkeypatch):
    derived, live = [], jobs._live
    monkeypatch.setattr(jobs, "_live", lambda spark, base, name, derive: derived.append(derive) or live(spark, base, name, derive))
    got, want = ({(r.year, r.gp): r for r in job(spark, sf001).collect()} for job in (jobs.live_pit_loss, jobs.pit_loss))
    assert got.keys() == want.keys() and got
    for race, row in got.items():
        assert (row.n_stops, row.median_loss) == (want[race].n_stops, want[race].median_loss)
        # The last digit of a deviation depends on the order of the stops.
        assert row.sd_loss == want[race].sd_loss or abs(row.sd_loss - want[race].sd_loss) < 1e-9
    # Stops are paired by looking a lap ahead; what is derived from them reads the stored pairs.
    assert "lead(" not in derived[0](jobs.laps_of(spark, sf001).limit(0).localCheckpoint())._jdf.queryExecution().toString()
