"""Audits of the landed data and of the timing feed itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.sources.schema import LAP_COLUMNS, LAP_KEY, RACE_KEY

# Default lateness (seconds after the lap ended) beyond which a record counts as late.
LATE_THRESHOLD_S = 300.0
# Relative standard deviation asked of the approximate distinct counts.
APPROX_RSD = 0.01
# Accuracy parameter of approximate percentiles: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10000


def _with_totals(per_race: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach a one-row global aggregate to every row through a broadcast equi-join on a constant."""
    one = F.lit(1).alias("_one")
    return per_race.select("*", one).join(F.broadcast(totals.select("*", one)), "_one").drop("_one")


def dataset_profile(laps: DataFrame) -> DataFrame:
    """Per race: lap count, with total rows, column count and race count repeated on each row."""
    per_race = laps.groupBy(*RACE_KEY).agg(F.count(F.lit(1)).alias("laps"))
    totals = per_race.agg(
        F.sum("laps").cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("n_races"),
    )
    return _with_totals(per_race, totals).select(
        *RACE_KEY, "laps", "total_rows", F.lit(len(LAP_COLUMNS)).alias("n_columns"), "n_races"
    )


def preview_laps(laps: DataFrame, n: int = 15) -> DataFrame:
    """First n laps in (year, gp, driver, lap_number) order: a distributed top-n, not a full sort."""
    return (
        laps.orderBy(*LAP_KEY)
        .limit(n)
        .select("driver", "gp", "lap_number", "compound", "tyre_life", "lap_time_seconds")
    )


def lap_revisions(records: DataFrame) -> DataFrame:
    """Per race: records, laps, exact repeats, revised laps and revisions that changed the time.

    Distinct records of one lap differ in `received_at`, so the counts are built from
    (lap, received_at) groups and then lap groups, both partially aggregated.
    """
    versions = records.groupBy(*LAP_KEY, "received_at").agg(
        F.count(F.lit(1)).alias("_copies"), F.first("lap_time_seconds").alias("_t")
    )
    per_lap = versions.groupBy(*LAP_KEY).agg(
        F.sum("_copies").alias("_records"),
        F.count(F.lit(1)).alias("_versions"),
        F.max_by(F.struct("_t"), "received_at").alias("_latest"),
        F.min_by(F.struct("_t"), "received_at").alias("_earliest"),
    )
    revised = F.col("_versions") > 1
    changed = revised & ~F.col("_latest._t").eqNullSafe(F.col("_earliest._t"))
    return per_lap.groupBy(*RACE_KEY).agg(
        F.sum("_records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("laps"),
        (F.sum("_records") - F.sum("_versions")).cast("long").alias("repeats"),
        F.count_if(revised).alias("revised_laps"),
        F.count_if(changed).alias("changed_time"),
    )


def late_records_report(records: DataFrame, threshold_s: float = LATE_THRESHOLD_S) -> DataFrame:
    """Per race: records judged for lateness, how many arrived late, and the worst delay in seconds."""
    elapsed = (F.unix_micros("received_at") - F.unix_micros("lap_start_date")) / 1e6
    delay = elapsed - F.col("lap_time_seconds")
    judged = records.filter(F.col("lap_start_date").isNotNull() & F.col("lap_time_seconds").isNotNull())
    all_races = records.select(*RACE_KEY).distinct()
    stats = judged.withColumn("_delay", delay).groupBy(*RACE_KEY).agg(
        F.count(F.lit(1)).alias("judged"),
        F.count_if(F.col("_delay") > threshold_s).alias("late"),
        F.max("_delay").alias("max_delay_s"),
    )
    return all_races.join(stats, RACE_KEY, "left").select(
        *RACE_KEY,
        F.coalesce(F.col("judged"), F.lit(0)).cast("long").alias("judged"),
        F.coalesce(F.col("late"), F.lit(0)).cast("long").alias("late"),
        "max_delay_s",
    )


def approx_race_counts(records: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per season: estimated races and car entries (HyperLogLog), and the exact record count."""
    return records.groupBy("year").agg(
        F.approx_count_distinct("gp", rsd).alias("races_est"),
        F.approx_count_distinct(F.struct("gp", "driver"), rsd).alias("entries_est"),
        F.count(F.lit(1)).alias("records"),
    )


def approx_pace_percentiles(dry: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile dry lap time per race and compound."""
    q = F.percentile_approx("lap_time_seconds", [0.1, 0.5, 0.9], accuracy)
    return (
        dry.groupBy(*RACE_KEY, "compound")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            *RACE_KEY,
            "compound",
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )
