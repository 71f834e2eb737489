"""Pricing pit stops: what a stop costs against the driver's own pace around it.

A usable stop is a green in-lap followed by a green out-lap, both timed and below
the race's pace cutoff. Its reference pace is the median of the driver's normal
racing laps within a band of laps around the stop. The band lookup is an equi-join
on slices of a race as long as a band, so its cost is linear in stops and never fans
out over a driver's whole race.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.expressions import is_green, neutral_kind
from lapwise.sources.schema import DRIVER_KEY, RACE_KEY

# Reference pace uses the driver's normal laps from lap - BAND_BEFORE to lap + BAND_AFTER.
BAND_BEFORE = 6
BAND_AFTER = 7
# A stop needs at least this many normal laps in its band to be priced.
MIN_REF_LAPS = 4
OPENING_LAPS = 2


def usable_laps(laps: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Timed laps below their race's pace cutoff (unlisted races and null cutoffs keep all)."""
    return (
        laps.filter(F.col("lap_time_seconds").isNotNull())
        .join(cutoffs.select(*RACE_KEY, F.col("pace_cutoff_lap").alias("_cut")), RACE_KEY, "left")
        .filter(F.col("_cut").isNull() | (F.col("lap_number") < F.col("_cut")))
        .drop("_cut")
    )


def normal_laps(usable: DataFrame) -> DataFrame:
    """Usable racing laps: no pit activity, green, past the opening laps."""
    return usable.filter(
        F.col("pit_in_time").isNull()
        & F.col("pit_out_time").isNull()
        & is_green(F.col("track_status"))
        & (F.col("lap_number") > OPENING_LAPS)
    )


def green_stops(usable: DataFrame) -> DataFrame:
    """Green in-lap/out-lap pairs among usable laps, with both lap times.

    A pair is two laps in a row, so laps without pit activity need not be dealt out by driver.
    """
    w = Window.partitionBy(*DRIVER_KEY).orderBy("lap_number")
    return (
        usable.filter(F.col("pit_in_time").isNotNull() | F.col("pit_out_time").isNotNull())
        .select(
            *DRIVER_KEY,
            "lap_number",
            "lap_time_seconds",
            "pit_in_time",
            "track_status",
            F.lead("lap_number").over(w).alias("_next_lap"),
            F.lead("lap_time_seconds").over(w).alias("_next_time"),
            F.lead("pit_out_time").over(w).alias("_next_out"),
            F.lead("track_status").over(w).alias("_next_status"),
        )
        .filter(F.col("pit_in_time").isNotNull())
        .filter((F.col("_next_lap") == F.col("lap_number") + 1) & F.col("_next_out").isNotNull())
        .filter(is_green(F.col("track_status")) & is_green(F.col("_next_status")))
        .select(
            *DRIVER_KEY,
            F.col("lap_number").alias("lap"),
            F.col("lap_time_seconds").alias("in_lap_time"),
            F.col("_next_time").alias("out_lap_time"),
        )
    )


def stop_reference_pace(stops: DataFrame, normal: DataFrame) -> DataFrame:
    """Median and count of the driver's normal laps in the band around each stop; thin bands skipped."""

    def slice_of(lap: Column) -> Column:
        return F.floor(lap / (BAND_BEFORE + BAND_AFTER + 1))

    first, last = F.col("lap") - BAND_BEFORE, F.col("lap") + BAND_AFTER
    # A band lies in one or two slices.
    band = stops.select(*DRIVER_KEY, "lap", F.explode(F.sequence(slice_of(first), slice_of(last))).alias("_slice"))
    pace = normal.select(*DRIVER_KEY, slice_of(F.col("lap_number")).alias("_slice"), "lap_number", "lap_time_seconds")
    return (
        band.join(pace, DRIVER_KEY + ["_slice"], "inner")
        .filter(F.col("lap_number").between(first, last))
        .groupBy(*DRIVER_KEY, "lap")
        .agg(
            F.median("lap_time_seconds").alias("ref_pace"),
            F.count(F.lit(1)).alias("n_ref_laps"),
        )
        .filter(F.col("n_ref_laps") >= MIN_REF_LAPS)
    )


def stop_losses(stops: DataFrame, ref: DataFrame) -> DataFrame:
    """Time each priced stop cost: in-lap and out-lap excess over the reference pace."""
    return stops.join(ref, DRIVER_KEY + ["lap"], "inner").select(
        *DRIVER_KEY,
        "lap",
        ((F.col("in_lap_time") - F.col("ref_pace")) + (F.col("out_lap_time") - F.col("ref_pace"))).alias(
            "loss"
        ),
    )


def pit_loss(losses: DataFrame) -> DataFrame:
    """Per race: priced stops, median loss (unrounded) and its sample standard deviation."""
    return losses.groupBy(*RACE_KEY).agg(
        F.count(F.lit(1)).alias("n_stops"),
        F.median("loss").alias("median_loss"),
        F.stddev_samp("loss").alias("sd_loss"),
    )


def race_length(laps: DataFrame) -> DataFrame:
    """Highest timed lap number per race, rain laps included."""
    return (
        laps.filter(F.col("lap_time_seconds").isNotNull())
        .groupBy(*RACE_KEY)
        .agg(F.max("lap_number").alias("n_laps"))
    )


def actual_stops(laps: DataFrame) -> DataFrame:
    """Sorted in-lap numbers of every timed in-lap per driver; drivers who never pitted have no row."""
    return (
        laps.filter(F.col("lap_time_seconds").isNotNull() & F.col("pit_in_time").isNotNull())
        .groupBy(*DRIVER_KEY)
        .agg(F.sort_array(F.collect_set("lap_number")).alias("stops"))
    )


def stop_count_distribution(actual: DataFrame) -> DataFrame:
    """Drivers per race and number of stops made."""
    return (
        actual.groupBy(*RACE_KEY, F.size("stops").alias("n_stops"))
        .agg(F.count(F.lit(1)).alias("drivers"))
        .select(*RACE_KEY, F.col("n_stops").cast("int"), "drivers")
    )


def median_stop_laps(actual: DataFrame) -> DataFrame:
    """For drivers with exactly n stops: floor of the median lap of their i-th stop, for each i."""
    per_position = (
        actual.select(*RACE_KEY, F.size("stops").alias("n_stops"), F.posexplode("stops").alias("pos", "lap"))
        .groupBy(*RACE_KEY, "n_stops", "pos")
        .agg(F.floor(F.median("lap")).cast("int").alias("m"), F.count(F.lit(1)).alias("drivers"))
    )
    return (
        per_position.groupBy(*RACE_KEY, "n_stops")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "m"))).alias("_p"),
            F.max("drivers").alias("drivers"),
        )
        .select(
            *RACE_KEY,
            F.col("n_stops").cast("int"),
            F.transform("_p", lambda s: s["m"]).alias("median_laps"),
            "drivers",
        )
    )


def pit_loss_comparison(sql_loss: DataFrame, priced: DataFrame) -> DataFrame:
    """The simple SQL estimate beside the priced-stop median, per race present in either."""
    a = sql_loss.select(*RACE_KEY, F.col("n_stops").alias("sql_stops"), F.col("est_pit_loss_s").alias("sql_loss"))
    b = priced.select(*RACE_KEY, F.col("n_stops").alias("priced_stops"), "median_loss")
    return a.join(b, RACE_KEY, "full_outer").select(
        *RACE_KEY,
        "sql_stops",
        "sql_loss",
        "priced_stops",
        "median_loss",
        (F.col("median_loss") - F.col("sql_loss")).alias("difference"),
    )


# A lap's field pace needs at least this many drivers' racing laps on it.
MIN_FIELD_LAPS = 3


def paired_stops(usable: DataFrame) -> DataFrame:
    """Every in-lap/out-lap pair among usable laps, flagged neutral when either lap is not green."""
    w = Window.partitionBy(*DRIVER_KEY).orderBy("lap_number")
    return (
        usable.select(
            *DRIVER_KEY,
            "lap_number",
            "lap_time_seconds",
            "pit_in_time",
            "track_status",
            F.lead("lap_number").over(w).alias("_next_lap"),
            F.lead("lap_time_seconds").over(w).alias("_next_time"),
            F.lead("pit_out_time").over(w).alias("_next_out"),
            F.lead("track_status").over(w).alias("_next_status"),
        )
        .filter(F.col("pit_in_time").isNotNull())
        .filter((F.col("_next_lap") == F.col("lap_number") + 1) & F.col("_next_out").isNotNull())
        .select(
            *DRIVER_KEY,
            F.col("lap_number").alias("lap"),
            F.col("lap_time_seconds").alias("in_lap_time"),
            F.col("_next_time").alias("out_lap_time"),
            (~(is_green(F.col("track_status")) & is_green(F.col("_next_status")))).alias("neutral"),
            F.coalesce(
                neutral_kind(F.concat_ws("", F.col("track_status"), F.col("_next_status"))),
                F.lit("unknown"),
            ).alias("_kind"),
        )
        .withColumn("kind", F.when(F.col("neutral"), F.col("_kind")))
        .drop("_kind")
    )


def field_pace(usable: DataFrame, min_laps: int = MIN_FIELD_LAPS) -> DataFrame:
    """Median time of the laps run without pit activity, per race and lap number, whatever the flag.

    One group per race lap, so its size is bounded by the field, not by the race.
    """
    return (
        usable.filter(F.col("pit_in_time").isNull() & F.col("pit_out_time").isNull())
        .groupBy(*RACE_KEY, "lap_number")
        .agg(F.median("lap_time_seconds").alias("field_time"), F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= min_laps)
        .drop("_n")
    )


def _field_costs(stops: DataFrame, field: DataFrame) -> DataFrame:
    """Each paired stop's in-lap plus out-lap time over the field's median on those laps."""
    f_in = field.select(*RACE_KEY, F.col("lap_number").alias("lap"), F.col("field_time").alias("_f_in"))
    f_out = field.select(*RACE_KEY, (F.col("lap_number") - 1).alias("lap"), F.col("field_time").alias("_f_out"))
    return (
        stops.join(f_in, RACE_KEY + ["lap"], "inner")
        .join(f_out, RACE_KEY + ["lap"], "inner")
        .withColumn("_cost", (F.col("in_lap_time") - F.col("_f_in")) + (F.col("out_lap_time") - F.col("_f_out")))
    )


def neutral_stop_gain(stops: DataFrame, field: DataFrame) -> DataFrame:
    """Per race with a priced neutral stop: green and neutral stop costs against the field, and the gain.

    A stop's cost is its in-lap and out-lap time over the field's median on the same two
    laps, so a neutralised lap, slow for everyone, is not counted as time lost. `gain`
    is the median green cost minus the median neutral cost (null without green stops).
    """
    costs = _field_costs(stops, field)
    green_cost = F.when(~F.col("neutral"), F.col("_cost"))
    neutral_cost = F.when(F.col("neutral"), F.col("_cost"))
    per_race = costs.groupBy(*RACE_KEY).agg(
        F.count(green_cost).alias("green_stops"),
        F.median(green_cost).alias("green_cost"),
        F.count(neutral_cost).alias("neutral_stops"),
        F.median(neutral_cost).alias("neutral_cost"),
    )
    return per_race.filter(F.col("neutral_stops") > 0).select(
        *RACE_KEY,
        F.col("green_stops").cast("long"),
        "green_cost",
        F.col("neutral_stops").cast("long"),
        "neutral_cost",
        (F.col("green_cost") - F.col("neutral_cost")).alias("gain"),
    )


def stop_gain_by_flag(stops: DataFrame, field: DataFrame) -> DataFrame:
    """Per race and kind of neutralisation: stops, median field-relative cost, gain over green.

    Kinds are the strongest flag across a stop's in-lap and out-lap (red flag, safety car,
    virtual safety car, yellow; 'unknown' when a lap's code is missing or unrecognised). `gain` is the race's median green-stop cost minus the
    kind's median cost; null when the race has no priced green stop.
    """
    costs = _field_costs(stops, field)
    green = costs.filter(~F.col("neutral")).groupBy(*RACE_KEY).agg(
        F.count(F.lit(1)).alias("green_stops"), F.median("_cost").alias("green_cost")
    )
    by_kind = costs.filter(F.col("neutral")).groupBy(*RACE_KEY, "kind").agg(
        F.count(F.lit(1)).alias("stops"), F.median("_cost").alias("cost")
    )
    return by_kind.join(green, RACE_KEY, "left").select(
        *RACE_KEY,
        "kind",
        F.col("stops").cast("long"),
        "cost",
        F.coalesce(F.col("green_stops"), F.lit(0)).cast("long").alias("green_stops"),
        "green_cost",
        (F.col("green_cost") - F.col("cost")).alias("gain"),
    )
