"""Landing, merging, CSV export and the lap-record stream."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapwise.operators import cleaning
from lapwise.operators.laps import current_laps
from lapwise.sources import export, landing
from lapwise.sources.schema import LANDED_COLUMNS, LAP_COLUMNS, LAP_RECORD_SCHEMA
from lapwise.sources.tables import read_lap_records
from lapwise.streaming import live
from tests.compare import rows_match, run_reference

LANDED_SQL = """
WITH v AS (SELECT DISTINCT * FROM lap_records),
n AS (SELECT year, gp, driver, lap_number, count(*) AS n_versions FROM v GROUP BY ALL)
SELECT year, gp, driver, lap_number, stint, compound, tyre_life, lap_time_seconds, pit_in_time,
       pit_out_time, track_status, is_accurate, lap_start_date, received_at, n.n_versions
FROM v JOIN n USING (year, gp, driver, lap_number)
QUALIFY row_number() OVER (PARTITION BY year, gp, driver, lap_number ORDER BY received_at DESC) = 1
"""


def record(lap, received_min, secs, text=None, status="1", driver="AAA", gp="G, \"quoted\" Grand Prix"):
    """A made-up timing-feed record for tests."""
    if text is None and secs is not None:
        text = f"0 days 00:01:{secs - 60:06.3f}000" if secs >= 60 else None
    return (
        driver, lap, text, 1, "SOFT", lap, None, None, status, True, 2023, gp, secs,
        dt.datetime(2023, 5, 1, 13, 0), dt.datetime(2023, 5, 1, 13, received_min),
    )


def test_landing_matches_reference(spark, sf001):
    got = landing.latest_versions(landing.valid_records(read_lap_records(spark, sf001))).select(*LANDED_COLUMNS)
    want = run_reference(LANDED_SQL, sf001)
    rows_match([tuple(r) for r in got.collect()], want)


def test_quarantine_reasons(spark):
    rows = [
        record(3, 1, 80.5),
        record(4, 1, 80.5, text="garbage"),
        record(5, 1, None, text="0 days 00:01:20.500000"),
        record(6, 1, 81.0, text="0 days 00:01:20.000000"),
    ]
    df = spark.createDataFrame(rows, LAP_RECORD_SCHEMA)
    reasons = {r.lap_number: r.reason for r in landing.with_rejection_reason(df).collect()}
    assert reasons == {3: None, 4: "unparsable_lap_time", 5: "lap_time_null_mismatch", 6: "lap_time_disagrees"}


def test_merge_keeps_latest_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "laps")
    first = spark.createDataFrame([record(3, 5, 80.5), record(4, 5, 81.0)], LAP_RECORD_SCHEMA)
    landing.merge_batch(spark, first, path)
    # A late, older version of lap 3 and an exact repeat of lap 4 must not replace anything.
    second = spark.createDataFrame([record(3, 2, 90.0), record(4, 5, 81.0), record(5, 6, 82.0)], LAP_RECORD_SCHEMA)
    landing.merge_batch(spark, second, path)
    landing.merge_batch(spark, second, path)
    got = {r.lap_number: (r.lap_time_seconds, r.n_versions) for r in landing.read_lap_table(spark, path).collect()}
    assert got == {3: (80.5, 2), 4: (81.0, 1), 5: (82.0, 1)}


def test_csv_round_trip_keeps_text_and_nulls(spark, tmp_path):
    rows = [
        record(3, 1, 80.5, gp=' Ånäs, "Ring" 24h '),
        record(4, 1, None, gp="São Ribeira"),
    ]
    laps = spark.createDataFrame(rows, LAP_RECORD_SCHEMA).select(*LAP_COLUMNS)
    path = str(tmp_path / "csv")
    export.write_laps_csv(laps, path)
    back = export.read_laps_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, laps.collect()), key=str)


def test_clean_laps_csv_round_trip(spark, sf01, tmp_path):
    clean = cleaning.clean_laps(current_laps(read_lap_records(spark, sf01)))
    path = str(tmp_path / "clean_csv")
    export.write_laps_csv(clean, path)
    back = export.read_laps_csv(spark, path)
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0


def _split_in_arrival_order(spark, base_dir, parts):
    """Records in arrival order, cut into `parts` consecutive chunks (test input only)."""
    ordered = read_lap_records(spark, base_dir).withColumn(
        "_chunk", F.ntile(parts).over(Window.orderBy("received_at", "year", "gp", "driver", "lap_number"))
    )
    return [ordered.filter(F.col("_chunk") == i + 1).drop("_chunk") for i in range(parts)]


def _write_chunk(chunk, folder, i):
    target = os.path.join(folder, f"chunk_{i:03d}")
    chunk.coalesce(1).write.mode("overwrite").parquet(target)
    for f in os.listdir(target):
        if f.endswith(".parquet"):
            os.replace(os.path.join(target, f), os.path.join(folder, f"batch_{i:03d}.parquet"))


def test_repeated_merge_keeps_one_copy_of_rejected_records(spark, tmp_path):
    path, quarantine = str(tmp_path / "laps"), str(tmp_path / "quarantine")
    batch = spark.createDataFrame([record(3, 5, 80.5), record(4, 5, 80.5, text="garbage")], LAP_RECORD_SCHEMA)
    for _ in range(2):
        landing.merge_batch(spark, batch, path, quarantine)
    assert spark.read.parquet(quarantine).count() == 1
    assert landing.read_lap_table(spark, path).count() == 1


def test_live_result_follows_a_revision_and_counts_rejected_records(spark, tmp_path):
    def wet(lap, minute, compound, secs=80.5, text=None):
        row = list(record(lap, minute, secs, text))
        row[4] = compound
        return tuple(row)

    source = str(tmp_path / "incoming")
    os.makedirs(source)
    result = live.LiveResult(str(tmp_path / "onset"), cleaning.wet_onset)
    # The wet lap has a time that does not parse: only the landed table leaves it out.
    steps = [([wet(5, 1, "WET", text="garbage"), wet(6, 1, "SOFT")], [5]), ([wet(5, 2, "SOFT")], [])]
    for i, (rows, onset) in enumerate(steps):
        _write_chunk(spark.createDataFrame(rows, LAP_RECORD_SCHEMA), source, i)
        live.run_lap_stream(spark, source, str(tmp_path / "table"), str(tmp_path / "ckpt"), [result], file_glob="batch_*.parquet")
        assert [r.onset for r in result.read(spark).collect()] == onset


def test_commit_that_is_broken_off_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "laps")
    landing.merge_batch(spark, spark.createDataFrame([record(3, 5, 80.5)], LAP_RECORD_SCHEMA), path)
    # As after a stop between writing the rows and listing their races.
    landing.latest_versions(spark.createDataFrame([record(3, 9, 99.0)], LAP_RECORD_SCHEMA)).write.partitionBy("year").parquet(f"{path}/rows/commit=unlisted")
    assert [r.lap_time_seconds for r in landing.read_lap_table(spark, path).collect()] == [80.5]


def test_csv_keeps_empty_text_apart_from_null(spark, tmp_path):
    row = list(record(3, 1, 80.5, status=""))
    laps = spark.createDataFrame([tuple(row)], LAP_RECORD_SCHEMA).select(*LAP_COLUMNS)
    export.write_laps_csv(laps, str(tmp_path / "csv"))
    assert export.read_laps_csv(spark, str(tmp_path / "csv")).first().track_status == ""


def test_stream_checks_each_batch_once(spark, tmp_path, monkeypatch):
    source, checks, check = str(tmp_path / "incoming"), [], landing.with_rejection_reason
    os.makedirs(source)
    monkeypatch.setattr(landing, "with_rejection_reason", lambda records: checks.append(1) or check(records))
    _write_chunk(spark.createDataFrame([record(3, 5, 80.5), record(4, 5, 80.5, text="garbage")], LAP_RECORD_SCHEMA), source, 0)
    table, result = str(tmp_path / "table"), live.LiveResult(str(tmp_path / "onset"), cleaning.wet_onset)
    live.run_lap_stream(spark, source, table, str(tmp_path / "ckpt"), [result], file_glob="batch_*.parquet")
    assert len(checks) == 1
    assert [r.lap_number for r in landing.read_lap_table(spark, table).collect()] == [3]
    assert landing.read_lap_table(spark, table + "_current").count() == 2


def test_quarantine_reads_a_batch_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def reason(lap):
        read.add(1)
        return "unparsable_lap_time" if lap == 4 else None

    records = spark.createDataFrame([record(lap, 5, 80.5) for lap in (3, 4, 5)], LAP_RECORD_SCHEMA)
    checked = records.withColumn("reason", F.udf(reason, "string").asNondeterministic()("lap_number"))
    landing.write_quarantine(checked, str(tmp_path / "quarantine"))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1
    assert read.value == 3


def test_csv_files_stay_small_enough_for_one_task(spark, tmp_path):
    laps = spark.createDataFrame([record(lap, 1, 80.5) for lap in range(3, 8)], LAP_RECORD_SCHEMA).select(*LAP_COLUMNS)
    export.write_laps_csv(laps.coalesce(1), str(tmp_path / "csv"), rows_per_file=2)
    back = export.read_laps_csv(spark, str(tmp_path / "csv"))
    assert len(back.inputFiles()) == 3
    assert sorted(r.lap_number for r in back.collect()) == [3, 4, 5, 6, 7]


def test_stream_merges_each_batch_once_and_takes_later_rejected_records(spark, tmp_path, monkeypatch):
    source, merges, merge = str(tmp_path / "incoming"), [], landing.merge_records
    os.makedirs(source)
    monkeypatch.setattr(landing, "merge_records", lambda *args: merges.append(1) or merge(*args))
    # Made up: the unreadable record of lap 3 is the later one, that of lap 4 the earlier one.
    rows = [record(3, 5, 80.5), record(3, 6, 81.5, text="garbage"), record(4, 5, 82.5, text="garbage"), record(4, 6, 83.5), record(5, 5, 84.5, text="garbage")]
    _write_chunk(spark.createDataFrame(rows, LAP_RECORD_SCHEMA), source, 0)
    result = live.LiveResult(str(tmp_path / "laps"), lambda laps: laps)
    live.run_lap_stream(spark, source, str(tmp_path / "table"), str(tmp_path / "ckpt"), [result], file_glob="batch_*.parquet")
    assert sorted((r.lap_number, r.lap_time_seconds) for r in result.read(spark).collect()) == [(3, 81.5), (4, 83.5), (5, 84.5)]
    assert len(merges) == 1
