"""The race calendar: resolving re-published listings and matching it against the laps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.sources.schema import RACE_EVENT_SCHEMA, RACE_KEY

EVENT_COLUMNS = [f.name for f in RACE_EVENT_SCHEMA.fields]


def current_calendar(events: DataFrame) -> DataFrame:
    """One listing per race: the one with the highest event_id, plus how many listings the race has."""
    latest = F.max_by(F.struct(*EVENT_COLUMNS), "event_id")
    return (
        events.groupBy(*RACE_KEY)
        .agg(latest.alias("_e"), F.count(F.lit(1)).alias("listings"))
        .select(*[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS], "listings")
    )


def pace_cutoffs(events: DataFrame) -> DataFrame:
    """Per listed race, the lap from which laps are unfit for pricing stops (null when none)."""
    return current_calendar(events).select(*RACE_KEY, "pace_cutoff_lap")


def listed_laps(laps: DataFrame, events: DataFrame) -> DataFrame:
    """Laps of races that appear in the calendar at least once; repeat listings add nothing."""
    return laps.join(events.select(*RACE_KEY), RACE_KEY, "left_semi")


def unlisted_races(laps: DataFrame, events: DataFrame) -> DataFrame:
    """Races present in the laps but missing from the calendar, with their lap counts."""
    return (
        laps.join(events.select(*RACE_KEY), RACE_KEY, "left_anti")
        .groupBy(*RACE_KEY)
        .agg(F.count(F.lit(1)).alias("laps"))
    )


def calendar_coverage(laps: DataFrame, events: DataFrame) -> DataFrame:
    """Every race in the laps or the calendar: listings, latest listing, lap count, distance, status."""
    lap_side = laps.groupBy(*RACE_KEY).agg(
        F.count(F.lit(1)).alias("_laps"),
        F.max(F.when(F.col("lap_time_seconds").isNotNull(), F.col("lap_number"))).alias("race_length"),
    )
    cal = current_calendar(events).select(
        *RACE_KEY,
        F.col("listings"),
        F.col("event_id").alias("latest_event_id"),
        "scheduled_laps",
    )
    joined = lap_side.join(cal, RACE_KEY, "full_outer")
    status = (
        F.when(F.col("listings").isNotNull() & F.col("_laps").isNotNull(), "ok")
        .when(F.col("_laps").isNotNull(), "unlisted")
        .otherwise("no_laps")
    )
    return joined.select(
        *RACE_KEY,
        F.coalesce(F.col("listings"), F.lit(0)).cast("long").alias("listings"),
        "latest_event_id",
        "scheduled_laps",
        F.coalesce(F.col("_laps"), F.lit(0)).cast("long").alias("laps"),
        "race_length",
        status.alias("status"),
    )
