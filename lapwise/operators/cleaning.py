"""Lap cleaning: keep the laps that measure tyre and fuel pace.

Five row filters run first (untimed, pit, opening, non-green and rain-affected
laps), then a robust per-stint outlier cut: each stint is detrended against its
own least-squares line on tyre age and laps further than three robust sigmas
(MAD-based, with floors) from that line are removed. Every step is a filter or a
window over the stint key, so that laps dealt out by driver are not shuffled again.
Only the first wet lap of each race is found beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.expressions import DRY_COMPOUNDS, WET_COMPOUNDS, is_green
from lapwise.sources.schema import LAP_COLUMNS, RACE_KEY, STINT_KEY
from lapwise.sources.workspace import stored

# Outlier rule: keep |residual| <= max(K * scale, FLOOR); scale = max(1.4826 * MAD, MIN_SCALE).
OUTLIER_K = 3.0
OUTLIER_FLOOR = 0.5
MAD_TO_SIGMA = 1.4826
MIN_SCALE = 0.15
# Stints with fewer rows than this are centred on their median instead of a line.
MIN_FIT = 5
# Laps up to this number are the start and are never representative.
OPENING_LAPS = 2
# The rain cut starts this many laps before the first wet-tyre lap.
RAIN_BUFFER = 1

FUNNEL_STEPS = ["start", "timed", "not_pit", "after_lap_2", "green", "before_rain", "inliers"]


def wet_onset(laps: DataFrame) -> DataFrame:
    """First lap of each race run on a wet-weather tyre, timed or not; dry races have no row."""
    return (
        laps.filter(F.col("compound").isin(WET_COMPOUNDS))
        .groupBy(*RACE_KEY)
        .agg(F.min("lap_number").alias("onset"))
    )


def records_from_first_wet(records: DataFrame) -> DataFrame:
    """Delivered records of laps from the first one that any record puts on wet-weather tyres.

    The wet onset depends on no others, so the laps of dry races need not be shuffled for it.
    """
    first = records.filter(F.col("compound").isin(WET_COMPOUNDS)).groupBy(*RACE_KEY).agg(F.min("lap_number").alias("_first"))
    return records.join(stored(first, "first-wet"), RACE_KEY).filter(F.col("lap_number") >= F.col("_first")).drop("_first")


def _step_flags(laps: DataFrame, onset: DataFrame | None = None) -> DataFrame:
    """Attach the race's wet onset and one boolean per row filter, cumulative in order."""
    # At most one small row per race. Written first, its size is known when the join is planned: a
    # small table then goes to the laps, which need not be shuffled by race, large races included.
    onset = stored(wet_onset(laps) if onset is None else onset, "wet-onset")
    timed = F.col("lap_time_seconds").isNotNull()
    not_pit = F.col("pit_in_time").isNull() & F.col("pit_out_time").isNull()
    after = F.col("lap_number") > OPENING_LAPS
    green = is_green(F.col("track_status"))
    dry = F.col("onset").isNull() | (F.col("lap_number") < F.col("onset") - RAIN_BUFFER)
    return (
        laps.join(onset, RACE_KEY, "left")
        .withColumn("_timed", timed)
        .withColumn("_not_pit", F.col("_timed") & not_pit)
        .withColumn("_after_lap_2", F.col("_not_pit") & after)
        .withColumn("_green", F.col("_after_lap_2") & green)
        .withColumn("_before_rain", F.col("_green") & dry)
    )


def pre_outlier_laps(laps: DataFrame, onset: DataFrame | None = None) -> DataFrame:
    """Laps passing every cleaning filter before the outlier step.

    Rows without a stint number or tyre age cannot be placed on a stint trend and are
    dropped here. `onset` is the laps' `wet_onset` where a caller has a cheaper way to it.
    """
    return (
        _step_flags(laps, onset)
        .filter(F.col("_before_rain"))
        .filter(F.col("stint").isNotNull() & F.col("tyre_life").isNotNull())
        .select(*laps.columns)
    )


def _median(col: Column) -> Column:
    return F.percentile(col, F.lit(0.5))


def stint_outlier_scores(pre: DataFrame) -> DataFrame:
    """Residual from the stint trend, stint noise scale, threshold and verdict per lap.

    All windows share the partitioning (year, gp, driver, stint), so Spark plans one
    exchange and one sort for the stacked windows.
    """
    w = Window.partitionBy(*STINT_KEY)
    y, x = F.col("lap_time_seconds"), F.col("tyre_life").cast("double")
    slope = F.regr_slope(y, x).over(w)
    intercept = F.regr_intercept(y, x).over(w)
    line = F.when(slope.isNull(), F.avg(y).over(w)).otherwise(intercept + slope * x)
    scored = (
        pre.withColumn("n", F.count(F.lit(1)).over(w))
        .withColumn(
            "residual",
            y - F.when(F.col("n") >= MIN_FIT, line).otherwise(_median(y).over(w)),
        )
        .withColumn("_centre", _median(F.col("residual")).over(w))
        .withColumn("_mad", _median(F.abs(F.col("residual") - F.col("_centre"))).over(w))
        .withColumn("scale", F.greatest(MAD_TO_SIGMA * F.col("_mad"), F.lit(MIN_SCALE)))
        .withColumn("threshold", F.greatest(OUTLIER_K * F.col("scale"), F.lit(OUTLIER_FLOOR)))
        .withColumn("kept", F.abs(F.col("residual")) <= F.col("threshold"))
    )
    return scored.drop("_centre", "_mad")


def clean_laps(laps: DataFrame, onset: DataFrame | None = None) -> DataFrame:
    """Laps that measure tyre and fuel pace: all five filters, then the outlier cut."""
    return (
        stint_outlier_scores(pre_outlier_laps(laps, onset)).filter(F.col("kept")).select(*LAP_COLUMNS)
    )


def dry_laps(clean: DataFrame) -> DataFrame:
    """Clean laps on SOFT, MEDIUM or HARD tyres: the input of every wear model."""
    return clean.filter(F.col("compound").isin(DRY_COMPOUNDS))


def cleaning_funnel(laps: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, with rows removed by the step and cumulative percent.

    Built from per-row step flags and one aggregate, not a count per step.
    """
    flags = _step_flags(laps)
    pre = (
        flags.filter(F.col("_before_rain"))
        .filter(F.col("stint").isNotNull() & F.col("tyre_life").isNotNull())
        .select(*laps.columns)
    )
    kept = stint_outlier_scores(pre).filter(F.col("kept")).select(
        "year", "gp", "driver", "lap_number", F.lit(True).alias("_inlier")
    )
    counted = flags.join(kept, ["year", "gp", "driver", "lap_number"], "left")
    step_cols = ["_timed", "_not_pit", "_after_lap_2", "_green", "_before_rain", "_inlier"]
    totals = counted.agg(
        F.count(F.lit(1)).alias("c0"),
        *[F.count_if(F.coalesce(F.col(c), F.lit(False))).alias(f"c{i + 1}") for i, c in enumerate(step_cols)],
    )
    entries = []
    for i, name in enumerate(FUNNEL_STEPS):
        removed = f"c{i - 1} - c{i}" if i else "0L"
        entries.append(f"{i + 1}, '{name}', c{i}, {removed}")
    stacked = f"stack({len(FUNNEL_STEPS)}, {', '.join(entries)}) AS (step_order, step, rows, removed)"
    return totals.selectExpr("c0 AS start_rows", stacked).select(
        F.col("step_order").cast("int"),
        "step",
        F.col("rows").cast("long"),
        F.col("removed").cast("long"),
        F.when(
            F.col("start_rows") > 0,
            100.0 * (F.col("start_rows") - F.col("rows")) / F.col("start_rows"),
        ).alias("pct_removed"),
    )


def wet_cut_report(laps: DataFrame) -> DataFrame:
    """Per wet race: onset, first cut lap and how many laps the rain cut removes."""
    flags = _step_flags(laps)
    cut = (
        flags.filter(F.col("_green") & F.col("onset").isNotNull())
        .filter(F.col("lap_number") >= F.col("onset") - RAIN_BUFFER)
        .groupBy(*RACE_KEY)
        .agg(F.count(F.lit(1)).alias("dropped"))
    )
    return (
        wet_onset(laps)
        .join(cut, RACE_KEY, "left")
        .select(
            *RACE_KEY,
            "onset",
            (F.col("onset") - RAIN_BUFFER).alias("cut_from"),
            F.coalesce(F.col("dropped"), F.lit(0)).cast("long").alias("dropped"),
        )
    )
