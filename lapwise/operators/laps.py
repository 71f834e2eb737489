"""Current laps: the valid version of every lap out of the delivered records.

The feed re-sends some laps (exact repeats) and revises others later. The version
with the latest `received_at` is the valid one; versions of one lap never share a
receive time, so repeats collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.sources.schema import DRIVER_KEY, LAP_COLUMNS, LAP_KEY


def current_laps(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (year, gp, driver, lap_number): the latest received record.

    The records are hash-partitioned by (year, gp, driver), a prefix of the lap key:
    that one exchange serves the version window here and every later window or
    aggregate keyed by driver, stint or lap (cleaning, stints, pit-stop pairing), so
    those run without another shuffle of the lap data. A driver's race is a few
    hundred records at most, so partitions stay even.
    """
    cols = columns or LAP_COLUMNS
    w = Window.partitionBy(*LAP_KEY).orderBy(F.col("received_at").desc())
    return (
        records.repartition(*DRIVER_KEY)
        .withColumn("_version", F.row_number().over(w))
        .filter(F.col("_version") == 1)
        .select(*cols)
    )


def timed_laps(laps: DataFrame) -> DataFrame:
    """Laps that carry a lap time."""
    return laps.filter(F.col("lap_time_seconds").isNotNull())
