"""Keeping the lap table and race-level results current from a stream of lap records.

`lap_records` is read with Structured Streaming. Each micro-batch, in `foreachBatch`:

1. rejected records are written to the quarantine under the batch id (a replayed
   batch overwrites its own output, never appends twice);
2. the valid records are merged into the year-partitioned lap table by lap key,
   keeping the latest received version and the set of version times, so records of
   any lateness are applied and replays change nothing;
3. if live results are registered, a table of current laps is brought up to date, as the
   batch analyses see them: the lap table's laps, or the rejected records that came later.
   Each result is recomputed from it for the races the batch touched, and swapped in for
   those races only.

All derived results here are race-local (wet onset, cleaning, stints, pit stops,
pit loss), so recomputing the touched races gives exactly the batch result on all
records seen so far. Progress is kept in the stream's checkpoint; after a stop the
query resumes from the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.sources import landing
from lapwise.sources.schema import LAP_COLUMNS, LAP_RECORD_SCHEMA, LAP_SCHEMA, RACE_KEY


@dataclass
class LiveResult:
    """A race-local result kept current: `derive` maps current laps of some races to its rows."""

    path: str
    derive: Callable[[DataFrame], DataFrame]

    def schema(self, spark: SparkSession):
        """Output schema, from the derivation applied to an empty lap table."""
        return self.derive(spark.createDataFrame([], LAP_SCHEMA)).schema

    def read(self, spark: SparkSession) -> DataFrame:
        """The current result rows (empty when nothing has been derived yet)."""
        return landing.read_races(spark, self.path, self.schema(spark))


def refresh_races(spark: SparkSession, laps: DataFrame, races: DataFrame, result: LiveResult) -> None:
    """Recompute `result` for `races` from current `laps` and replace those races' rows."""
    landing.commit_races(spark, result.derive(laps.join(races, RACE_KEY, "left_semi")), races, result.path)


def run_lap_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    results: list[LiveResult] | None = None,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> None:
    """Consume every lap record available under folder `source` and stop (available-now trigger).

    New files landing in `source` are picked up by the next run; `file_glob` restricts
    which file names count. Run it again, on a schedule or after a failure, to continue
    from the checkpoint.
    """
    results = results or []
    quarantine, current = table_path.rstrip("/") + "_quarantine", table_path.rstrip("/") + "_current"
    reader = spark.readStream.schema(LAP_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    stream = reader.parquet(source)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        # The batch is read for each use: to hold it would take memory for all its records.
        checked = landing.with_rejection_reason(batch)
        checked.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        races = landing.touched_races(batch)
        landing.merge_records(spark, checked.filter(F.col("reason").isNull()).drop("reason"), races, table_path)
        if results:
            # Rejected records are few, so those of all batches are looked through.
            rejected = spark.read.schema(checked.schema).parquet(quarantine).join(races, RACE_KEY, "left_semi")
            merged = landing.read_lap_table(spark, table_path).join(races, RACE_KEY, "left_semi")
            landing.commit_races(spark, landing.latest_of_both(merged, landing.latest_versions(rejected)), races, current)
            laps = landing.read_lap_table(spark, current).select(*LAP_COLUMNS)
            for result in results:
                refresh_races(spark, laps, races, result)

    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
