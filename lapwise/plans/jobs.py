"""Runnable jobs: each reads the input tables under a folder and returns one result.

Every function here takes `(spark, base_dir)`, where `base_dir` holds
`lap_records.parquet`, `race_events.parquet` and `strategy_scenarios.parquet`,
and composes the operators into one lazy plan. Jobs that must persist a table
(landing, publishing, CSV export) write it under the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.functions.expressions import DRY_COMPOUNDS
from lapwise.operators import audit, calendar, cleaning, confidence, degradation, pace, phases, pitloss, repair, strategy, tables, traffic
from lapwise.operators.laps import current_laps
from lapwise.sources import export, landing
from lapwise.sources.schema import LANDED_COLUMNS, LAP_COLUMNS, LAP_KEY, LAP_SCHEMA, RACE_KEY
from lapwise.sources.tables import read_lap_records, read_race_events, read_strategy_scenarios, table_path
from lapwise.streaming import live
from lapwise.sources.workspace import output_path, shared_root, stored


STINT_COLUMNS = [
    "year", "gp", "driver", "stint", "compound", "laps_run", "start_lap", "end_lap",
    "start_age", "end_age", "median_time", "best_time",
]
PIT_STOP_COLUMNS = ["year", "gp", "driver", "lap", "in_lap_time", "out_lap", "out_lap_time", "clean_for_pace"]


def laps_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current laps: the latest received version of every lap."""
    return current_laps(read_lap_records(spark, base_dir))


def onset_of(records: DataFrame) -> DataFrame:
    """Wet onset of each race, from those delivered records that can decide it."""
    return cleaning.wet_onset(current_laps(cleaning.records_from_first_wet(records), [*LAP_KEY, "compound"]))


def clean_laps_of(spark: SparkSession, base_dir: str) -> DataFrame:
    records = read_lap_records(spark, base_dir)
    return cleaning.clean_laps(current_laps(records), onset_of(records))


def stints_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.stints_table(clean_laps_of(spark, base_dir))


def wet_onset(spark: SparkSession, base_dir: str) -> DataFrame:
    """First wet-tyre lap of each race that turned wet."""
    return cleaning.wet_onset(laps_of(spark, base_dir))


def cleaning_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows left after each cleaning step."""
    return cleaning.cleaning_funnel(laps_of(spark, base_dir))


def wet_cut_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each wet race's rain cut starts and how many laps it removes."""
    return cleaning.wet_cut_report(laps_of(spark, base_dir))


def stint_outlier_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Residual, noise scale, threshold and verdict for every lap reaching the outlier step."""
    scores = cleaning.stint_outlier_scores(cleaning.pre_outlier_laps(laps_of(spark, base_dir)))
    return scores.select(
        "year", "gp", "driver", "lap_number", "stint", "n", "residual", "scale", "threshold", "kept"
    )


def laps_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean laps cut to the eight SQL columns."""
    return tables.laps_table(clean_laps_of(spark, base_dir))


def stints_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per stint and compound run on clean laps."""
    return stints_of(spark, base_dir)


def pit_stops_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired in-laps and out-laps with their pace-measurement flag."""
    return tables.pit_stops_table(laps_of(spark, base_dir))


def supported_compounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race and compound pairs backed by at least five stints."""
    return tables.supported_compounds(stints_of(spark, base_dir))


def stint_thirds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early versus late third of stints, per race and compound."""
    return tables.stint_thirds(tables.laps_table(clean_laps_of(spark, base_dir)))


def fastest_stints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fastest stints per race and compound, ties kept."""
    return tables.fastest_stints(stints_of(spark, base_dir))


def sql_pit_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Simple per-race pit loss against drivers' mean clean laps."""
    return _sql_pit_loss_of(laps_of(spark, base_dir))


def _sql_pit_loss_of(laps: DataFrame) -> DataFrame:
    return tables.sql_pit_loss(
        tables.pit_stops_table(laps), tables.laps_table(cleaning.clean_laps(laps))
    )


def driver_strategy_summary(spark: SparkSession, base_dir: str, year: int | None = None, gp: str | None = None) -> DataFrame:
    """Per-driver strategy summary of one race: by default the earliest (by year, then name)
    with stints, of those in `year` or named `gp` if given."""
    laps = laps_of(spark, base_dir)
    for column, value in (("year", year), ("gp", gp)):
        if value is not None:
            laps = laps.filter(F.col(column) == value)
    stints = tables.stints_table(cleaning.clean_laps(laps))
    return tables.driver_strategy_summary(
        stints, tables.pit_stops_table(laps), tables.first_race(stints)
    )


def clean_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the current laps and write them as a table partitioned by year, replacing earlier output.

    Returns the written table, read back.
    """
    path = output_path(spark, "clean_laps", base_dir)
    clean_laps_of(spark, base_dir).write.mode("overwrite").partitionBy("year").parquet(path)
    return spark.read.schema(LAP_SCHEMA).parquet(path).select(*LAP_COLUMNS)


def repaired_stints(spark: SparkSession, base_dir: str) -> DataFrame:
    """All laps with missing tyre data filled in, and which of them cleaning then keeps."""
    repaired = stored(repair.repaired_stints(laps_of(spark, base_dir)), "repaired-laps")
    clean = cleaning.clean_laps(repaired.select(*LAP_COLUMNS)).select(*LAP_KEY, F.lit(True).alias("is_clean"))
    return repaired.join(clean, LAP_KEY, "left").select(
        *LAP_KEY, "stint", "compound", "tyre_life", "filled", F.coalesce("is_clean", F.lit(False)).alias("is_clean")
    )


# ---------------------------------------------------------------- calendar and audits


def events_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_race_events(spark, base_dir)


def current_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current listing per race, re-published entries resolved."""
    return calendar.current_calendar(events_of(spark, base_dir))


def calendar_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Races in the laps or the calendar, matched against each other."""
    return calendar.calendar_coverage(laps_of(spark, base_dir), events_of(spark, base_dir))


def ingest_listed_races(spark: SparkSession, base_dir: str) -> DataFrame:
    """Laps of the races listed in the calendar; unlisted races are reported to a side table."""
    laps, events = laps_of(spark, base_dir), events_of(spark, base_dir)
    report = output_path(spark, "unlisted_races", base_dir)
    calendar.unlisted_races(laps, events).write.mode("overwrite").parquet(report)
    return calendar.listed_laps(laps, events)


def dataset_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, columns and races of the current lap data."""
    return audit.dataset_profile(laps_of(spark, base_dir))


def preview_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 15 laps in a stable order."""
    return audit.preview_laps(laps_of(spark, base_dir))


def lap_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeats and revisions per race in the delivered records."""
    return audit.lap_revisions(read_lap_records(spark, base_dir))


def late_records_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that arrived more than five minutes after their lap ended, per race."""
    return audit.late_records_report(read_lap_records(spark, base_dir))


def approx_race_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate races and entries per season over the whole record history."""
    return audit.approx_race_counts(read_lap_records(spark, base_dir))


def approx_pace_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 10/50/90th percentile dry lap time per race and compound."""
    return audit.approx_pace_percentiles(dry_of(spark, base_dir))


# ---------------------------------------------------------------- pit loss


def _pricing_inputs(spark: SparkSession, base_dir: str, laps: DataFrame | None = None):
    laps = laps if laps is not None else laps_of(spark, base_dir)
    usable = pitloss.usable_laps(laps, calendar.pace_cutoffs(events_of(spark, base_dir)))
    return usable, pitloss.green_stops(usable), pitloss.normal_laps(usable)


def green_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stops usable for pricing: green in-lap and out-lap pairs below the pace cutoff."""
    return _pricing_inputs(spark, base_dir)[1]


def stop_reference_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each usable stop's surrounding normal pace."""
    _, stops, normal = _pricing_inputs(spark, base_dir)
    return pitloss.stop_reference_pace(stops, normal)


def stop_losses_of(spark: SparkSession, base_dir: str, laps: DataFrame | None = None) -> DataFrame:
    _, stops, normal = _pricing_inputs(spark, base_dir, laps)
    return pitloss.stop_losses(stops, pitloss.stop_reference_pace(stops, normal))


def stop_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time each priced stop cost."""
    return stop_losses_of(spark, base_dir)


def pit_loss_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return pitloss.pit_loss(stop_losses_of(spark, base_dir))


def pit_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and spread of stop cost per race."""
    return pit_loss_of(spark, base_dir)


def race_length_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return pitloss.race_length(laps_of(spark, base_dir))


def race_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest timed lap per race."""
    return race_length_of(spark, base_dir)


def actual_stops_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return pitloss.actual_stops(laps_of(spark, base_dir))


def actual_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted pit laps per driver."""
    return actual_stops_of(spark, base_dir)


def stop_count_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers per race and number of stops."""
    return pitloss.stop_count_distribution(actual_stops_of(spark, base_dir))


def median_stop_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical lap of each stop, by number of stops made."""
    return pitloss.median_stop_laps(actual_stops_of(spark, base_dir))


def pit_loss_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL pit-loss estimate beside the priced-stop median per race."""
    laps = stored(laps_of(spark, base_dir), "current-laps")
    return pitloss.pit_loss_comparison(_sql_pit_loss_of(laps), pitloss.pit_loss(stop_losses_of(spark, base_dir, laps)))


def neutral_stop_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per race, how much cheaper stops under a non-green flag were than green stops.

    Both kinds are priced against the field's pace on the same laps, below the race's
    pace cutoff; races without a neutral stop have no row.
    """
    usable = _pricing_inputs(spark, base_dir)[0]
    return pitloss.neutral_stop_gain(pitloss.paired_stops(usable), pitloss.field_pace(usable))


def safety_car_stop_gain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per race and kind of neutralisation (red flag, safety car, virtual safety car, yellow),
    how much cheaper a stop under it was than a green stop, both priced against the field."""
    usable = _pricing_inputs(spark, base_dir)[0]
    return pitloss.stop_gain_by_flag(pitloss.paired_stops(usable), pitloss.field_pace(usable))


# ---------------------------------------------------------------- wear models


def dry_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.dry_laps(clean_laps_of(spark, base_dir))


def stint_support(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct stints per race and dry compound, and whether they suffice."""
    return degradation.stint_support(dry_of(spark, base_dir))


def per_compound_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Naive lap-and-age fit per race and compound."""
    return degradation.per_compound_fit(dry_of(spark, base_dir))


def race_progress_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Joint fuel and wear fit per race with driver effects."""
    return degradation.race_progress_fit(dry_of(spark, base_dir))


def compound_separation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether a race's compounds wear at different rates, beyond the error of the fit."""
    dry = dry_of(spark, base_dir)
    return degradation.compound_separation(degradation.race_progress_solution(dry), degradation.stint_support(dry))


def undercut_gain(spark: SparkSession, base_dir: str, max_gap_s: float = traffic.MAX_GAP_S) -> DataFrame:
    """Time gained by the earlier of two close drivers who stopped on different laps."""
    laps = current_laps(read_lap_records(spark, base_dir), [*LAP_COLUMNS, "lap_start_date"])
    stops = tables.pit_stops_table(laps).filter(F.col("clean_for_pace") == 1)
    return traffic.undercut_gain(laps, stops, max_gap_s)


def traffic_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """What running close behind another car costs in lap time, per race and gap."""
    records = read_lap_records(spark, base_dir)
    laps = traffic.gap_ahead(current_laps(records, [*LAP_COLUMNS, "lap_start_date"]))
    scores = cleaning.stint_outlier_scores(cleaning.pre_outlier_laps(laps, onset_of(records))).filter(F.col("lap_start_date").isNotNull())
    return traffic.traffic_cost(stored(scores.select(*RACE_KEY, "gap", "residual"), "scored-laps"))


def degradation_rates_of(spark: SparkSession, base_dir: str, dry: DataFrame | None = None) -> DataFrame:
    dry = dry if dry is not None else dry_of(spark, base_dir)
    return degradation.degradation_rates(degradation.race_progress_fit(dry), degradation.stint_support(dry))


def degradation_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wear per lap for compounds with enough stints."""
    return degradation_rates_of(spark, base_dir)


def degradation_matrix(spark: SparkSession, base_dir: str, view: str = "all") -> DataFrame:
    """Race by compound table of wear slopes rounded to 3 dp: of `all` fitted compounds, or only
    of those `supported` by enough stints."""
    dry = dry_of(spark, base_dir)
    fit = degradation.race_progress_fit(dry).filter(F.col("term").isin(DRY_COMPOUNDS))
    slopes = fit.select(*RACE_KEY, F.col("term").alias("compound"), F.round("estimate", 3).alias("slope"))
    if view == "supported":
        supported = degradation.stint_support(dry).filter("supported").select(*RACE_KEY, "compound")
        slopes = slopes.join(supported, [*RACE_KEY, "compound"], "left_semi")
    elif view != "all":
        raise ValueError(f"view must be 'all' or 'supported', not {view!r}")
    return degradation.degradation_matrix(degradation.dry_races(dry), slopes)


def excluded_compounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Race and dry compound pairs without a reported wear rate."""
    dry = dry_of(spark, base_dir)
    return degradation.excluded_compounds(degradation.dry_races(dry), degradation_rates_of(spark, base_dir, dry))


def compound_pace_of(spark: SparkSession, base_dir: str, dry: DataFrame | None = None) -> DataFrame:
    # The fit and the count of stints both read the laps, so they are cleaned once for both.
    dry = dry if dry is not None else stored_dry_of(spark, base_dir)
    return degradation.compound_pace_fit(dry, degradation.stint_support(dry))


def compound_pace_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wear slopes and fresh-tyre offsets per race for supported compounds."""
    return compound_pace_of(spark, base_dir)


def offset_significance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest fresh-tyre offset in standard errors across races."""
    return degradation.offset_significance(compound_pace_of(spark, base_dir))


def strategy_params_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return degradation.strategy_params(compound_pace_of(spark, base_dir))


def strategy_params(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wear slopes used by strategy search, offsets zeroed."""
    return strategy_params_of(spark, base_dir)


def fuel_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Range of the fuel coefficient across races for the naive and the joint fit."""
    dry = dry_of(spark, base_dir)
    return degradation.fuel_spread(degradation.per_compound_fit(dry), degradation.race_progress_fit(dry))


def _fuel_corrected(dry: DataFrame, extra: list[str] | None = None) -> DataFrame:
    # The fit is a few rows per race; stored, it is solved once for all that read it.
    return degradation.fuel_corrected_laps(dry, stored(degradation.race_progress_fit(dry), "progress-fit"), extra)


def fuel_corrected_of(dry: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Fuel-corrected laps, stored: medians and curves read them more than once."""
    return stored(_fuel_corrected(dry, extra), "corrected-laps")


def stored_dry_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry clean laps for jobs that read them several times."""
    return stored(dry_of(spark, base_dir), "dry-laps")


def fuel_corrected_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry laps with fuel burn removed and drivers on a common baseline."""
    return _fuel_corrected(stored_dry_of(spark, base_dir))


def stint_pace_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per stint, fuel-corrected lap-time slope on tyre age, ranked within race and compound.

    Ranks drivers by tyre management: with fuel burn and driver pace removed, a flatter
    stint means the driver lost less time to wear.
    """
    return degradation.stint_pace_drift(fuel_corrected_of(stored_dry_of(spark, base_dir), extra=["stint"]))


def raw_age_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median uncleaned lap time by tyre age."""
    return degradation.raw_age_curve(laps_of(spark, base_dir))


def age_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median clean lap time by tyre age, where supported."""
    return degradation.age_curve(stored_dry_of(spark, base_dir))


def approx_age_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median clean lap time by tyre age, same support rules."""
    return degradation.age_curve(stored_dry_of(spark, base_dir), approximate=True)


def corrected_age_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median fuel-corrected lap time by tyre age, where supported."""
    return degradation.corrected_age_curve(fuel_corrected_of(stored_dry_of(spark, base_dir)))


def _curve_slopes(spark: SparkSession, base_dir: str) -> DataFrame:
    dry = stored_dry_of(spark, base_dir)
    curves = degradation.age_curve(dry).withColumn("view", F.lit("raw")).unionByName(
        degradation.corrected_age_curve(fuel_corrected_of(dry)).withColumn("view", F.lit("corrected"))
    )
    return degradation.curve_slopes(curves)


def curve_slopes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Straight-line wear slope of the clean and the fuel-corrected age curves."""
    return _curve_slopes(spark, base_dir)


def slope_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean versus fuel-corrected curve slope per race and compound."""
    return degradation.slope_comparison(_curve_slopes(spark, base_dir))


def race_phases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each driver's race cut into phases of steady pace, fuel and tyre wear taken out."""
    dry = stored_dry_of(spark, base_dir)
    return phases.race_phases(phases.lap_pace(dry, degradation.race_progress_fit(dry)))


def season_driver_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drivers ranked by pace over a season, fuel, tyre wear and the races themselves taken out."""
    dry = stored_dry_of(spark, base_dir)
    return pace.season_driver_pace(phases.lap_pace(dry, degradation.race_progress_fit(dry)))


def tyre_cliff(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tyre age from which on a compound's wear turns worse, per race."""
    dry = stored_dry_of(spark, base_dir)
    corrected = fuel_corrected_of(dry)
    return degradation.tyre_cliff(corrected, degradation.corrected_age_curve(corrected), degradation.stint_support(dry))


def observed_max_age_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return degradation.observed_max_age(dry_of(spark, base_dir))


def observed_max_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oldest clean tyre age per race and dry compound."""
    return observed_max_age_of(spark, base_dir)


def degradation_vs_thirds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model wear rate beside the stint-thirds signal, with sign agreement."""
    clean = clean_laps_of(spark, base_dir)
    return degradation.degradation_vs_thirds(
        degradation_rates_of(spark, base_dir, cleaning.dry_laps(clean)),
        tables.stint_thirds(tables.laps_table(clean)),
    )


# ---------------------------------------------------------------- strategy


def _strategy_inputs(spark: SparkSession, base_dir: str, keep_offsets: bool = False):
    """Race setup (N, compounds, coefficients) and measured pit loss per race."""
    laps = stored(laps_of(spark, base_dir), "current-laps")
    # What tells clean laps apart is of no use after cleaning, so it is not sorted with them.
    clean = cleaning.clean_laps(laps).select(*LAP_KEY, "stint", "compound", "tyre_life", "lap_time_seconds")
    dry = stored(cleaning.dry_laps(clean), "dry-laps")
    pace = degradation.compound_pace_fit(dry, degradation.stint_support(dry))
    params = pace.select(*RACE_KEY, "compound", "deg", "base") if keep_offsets else degradation.strategy_params(pace)
    setup = strategy.race_setup(pitloss.race_length(laps), params)
    usable = pitloss.usable_laps(laps, calendar.pace_cutoffs(events_of(spark, base_dir)))
    # A few rows per driver, read for the pace around each stop and for its price.
    stops = stored(pitloss.green_stops(usable), "green-stops")
    losses = pitloss.stop_losses(stops, pitloss.stop_reference_pace(stops, pitloss.normal_laps(usable)))
    pit = pitloss.pit_loss(losses).select(*RACE_KEY, F.col("median_loss").alias("pit"), F.col("n_stops").alias("priced_stops"))
    # One small row per race: materialise it once in the shared checkpoint folder so
    # the search stages do not re-run cleaning and model fitting.
    shared_root(spark)
    inputs = setup.join(pit, RACE_KEY, "left").checkpoint()
    return laps, dry, inputs.drop("pit", "priced_stops"), inputs.select(*RACE_KEY, "pit", "priced_stops")


def stop_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every legal one- and two-stop lap list per race."""
    return strategy.stop_candidates(race_length_of(spark, base_dir))


def compound_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ordered compound choice per race for one and two stops."""
    laps = laps_of(spark, base_dir)
    return strategy.compound_sequences(strategy.race_setup(pitloss.race_length(laps), strategy_params_of(spark, base_dir)))


def strategy_costs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cost of every legal one- and two-stop plan per race."""
    _, _, setup, pit = _strategy_inputs(spark, base_dir)
    return strategy.strategy_costs(setup, pit)


def best_strategies_of(spark: SparkSession, base_dir: str):
    laps, dry, setup, pit = _strategy_inputs(spark, base_dir)
    # Two rows per race, used several times by the reports: search once.
    return laps, dry, setup, pit, strategy.best_strategies(setup, pit).checkpoint()


def best_strategies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cheapest one-stop and two-stop plan per race."""
    return best_strategies_of(spark, base_dir)[4]


def many_stop_strategies(spark: SparkSession, base_dir: str, max_stops: int = 3) -> DataFrame:
    """Cheapest plan per race for every stop count from one to `max_stops`."""
    _, _, setup, pit = _strategy_inputs(spark, base_dir)
    return strategy.best_strategies(setup, pit, counts=range(1, max_stops + 1))


def strategy_with_pace_offsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best one- and two-stop plans keeping the fitted fresh-tyre offsets."""
    _, _, setup, pit = _strategy_inputs(spark, base_dir, keep_offsets=True)
    return strategy.best_strategies(setup, pit)


def stop_break_even(spark: SparkSession, base_dir: str) -> DataFrame:
    """One versus two stops per race: preference, margin and break-even pit loss."""
    _, _, _, pit, best = best_strategies_of(spark, base_dir)
    return strategy.stop_break_even(best, pit)


def strategy_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How sure the choice between one and two stops is, given the noise in pit loss and wear."""
    laps = stored(laps_of(spark, base_dir), "current-laps")
    dry = stored(cleaning.dry_laps(cleaning.clean_laps(laps)), "dry-laps")
    support = degradation.stint_support(dry)
    solution = stored(degradation.compound_pace_solution(dry, support), "pace-fit")
    losses = stored(stop_losses_of(spark, base_dir, laps), "stop-losses")
    setup = strategy.race_setup(pitloss.race_length(laps), degradation.strategy_params(degradation.compound_pace_fit(dry, support, solution)))
    pit = pitloss.pit_loss(losses).select(*RACE_KEY, F.col("median_loss").alias("pit"))
    break_even = strategy.stop_break_even(strategy.best_strategies(setup, pit), pit)
    return confidence.strategy_confidence(break_even, setup, degradation.slope_covariances(solution), losses)


def plan_extrapolation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each best plan runs a stint past the oldest tyre age seen."""
    _, dry, _, _, best = best_strategies_of(spark, base_dir)
    return strategy.plan_extrapolation(best, degradation.observed_max_age(dry))


def strategy_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model plans beside the stops drivers actually made."""
    laps, dry, _, pit, best = best_strategies_of(spark, base_dir)
    actual = pitloss.actual_stops(laps)
    return strategy.strategy_vs_actual(
        best,
        strategy.stop_break_even(best, pit),
        pitloss.stop_count_distribution(actual),
        pitloss.median_stop_laps(actual),
        strategy.plan_extrapolation(best, degradation.observed_max_age(dry)),
    )


def one_stop_curve_of(spark: SparkSession, base_dir: str) -> DataFrame:
    _, _, setup, pit = _strategy_inputs(spark, base_dir)
    return strategy.one_stop_curve(setup, pit)


def one_stop_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best one-stop cost for each stop lap."""
    return one_stop_curve_of(spark, base_dir)


def relative_stop_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-stop cost relative to the best stop lap, optimum marked."""
    return strategy.relative_stop_cost(one_stop_curve_of(spark, base_dir))


def pit_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Contiguous stop-lap window within one second of the best one-stop plan."""
    return strategy.pit_window(strategy.relative_stop_cost(one_stop_curve_of(spark, base_dir)))


def two_stop_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much worse the best two-stop plan is than the best one-stop lap."""
    _, _, setup, pit = _strategy_inputs(spark, base_dir)
    return strategy.two_stop_gap(strategy.best_strategies(setup, pit), strategy.one_stop_curve(setup, pit))


def strategy_what_if(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best plan for each requested scenario."""
    _, _, setup, pit = _strategy_inputs(spark, base_dir)
    return strategy.strategy_what_if(read_strategy_scenarios(spark, base_dir), setup, pit)


def pit_call(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every car after every lap, the cheapest way to finish: stops left, next stop and tyre."""
    laps, _, setup, pit = _strategy_inputs(spark, base_dir)
    return strategy.pit_calls(laps, setup, pit)


def driver_strategy_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each driver's own stops and tyres cost, beside the race's best plan."""
    laps, _, setup, pit = _strategy_inputs(spark, base_dir)
    return strategy.driver_strategy_loss(laps, pitloss.actual_stops(laps), setup, pit)


def preseason_plan(spark: SparkSession, base_dir: str) -> DataFrame:
    """A plan for each listed race from the latest earlier season, and how good it turned out."""
    _, _, setup, pit = _strategy_inputs(spark, base_dir)
    listings = calendar.current_calendar(events_of(spark, base_dir))
    return strategy.preseason_plans(listings.select(*RACE_KEY, "scheduled_laps"), setup, pit)


def race_strategy_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """One line per race: pit loss, preferred stop count, best cost and pit window."""
    _, _, setup, pit, best = best_strategies_of(spark, base_dir)
    priced = pit.select(*RACE_KEY, F.col("pit").alias("median_loss"), F.col("priced_stops").alias("n_stops"))
    curve = strategy.one_stop_curve(setup, pit)
    return strategy.race_strategy_report(
        priced,
        strategy.stop_break_even(best, pit),
        best,
        strategy.pit_window(strategy.relative_stop_cost(curve)),
        strategy.two_stop_gap(best, curve),
    )


# ---------------------------------------------------------------- landing and export


def land_lap_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate, de-duplicate and land the delivered records as a year-partitioned lap table.

    Rejected records go to a quarantine table beside it. Reruns replace both.
    """
    records = read_lap_records(spark, base_dir)
    path = output_path(spark, "lap_table", base_dir)
    rejected = landing.with_rejection_reason(records).filter(F.col("reason").isNotNull())
    rejected.write.mode("overwrite").parquet(path + "_quarantine")
    landing.write_lap_table(landing.latest_versions(landing.valid_records(records)), path, records)
    return landing.read_lap_table(spark, path).select(*LANDED_COLUMNS)


def incremental_lap_merge(spark: SparkSession, base_dir: str, received_from: datetime | None = None) -> DataFrame:
    """Land the records received before a time, by default the median receive time, then merge
    the rest in as a batch (twice, to show that a repeated merge changes nothing)."""
    records = read_lap_records(spark, base_dir)
    cut = received_from or records.agg(F.percentile_approx("received_at", 0.5).alias("t")).first()["t"]
    path = output_path(spark, "merged_lap_table", base_dir)
    quarantine = path + "_quarantine"
    before = records.filter(F.col("received_at") < F.lit(cut))
    batch = records.filter(F.col("received_at") >= F.lit(cut))
    landing.write_quarantine(landing.with_rejection_reason(before), quarantine)
    landing.write_lap_table(landing.latest_versions(landing.valid_records(before)), path, before)
    landing.merge_batch(spark, batch, path, quarantine)
    landing.merge_batch(spark, batch, path, quarantine)
    return landing.read_lap_table(spark, path).select(*LANDED_COLUMNS)


def laps_csv_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write clean laps as headed CSV and read them back with the declared schema."""
    path = output_path(spark, "clean_laps_csv", base_dir)
    export.write_laps_csv(clean_laps_of(spark, base_dir), path)
    return export.read_laps_csv(spark, path)


def publish_race_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and register the laps, stints and pit_stops tables; report their row counts."""
    laps = stored(laps_of(spark, base_dir), "current-laps")
    clean = stored(cleaning.clean_laps(laps), "clean-laps")
    return export.publish_tables(
        spark,
        {
            "laps": tables.laps_table(clean),
            "stints": tables.stints_table(clean),
            "pit_stops": tables.pit_stops_table(laps),
        },
        output_path(spark, "published", base_dir),
    )


# ---------------------------------------------------------------- streaming


def _stream(spark: SparkSession, base_dir: str, name: str, results: list[live.LiveResult]) -> str:
    """Run the lap-record stream for job `name` to the end of the available input."""
    table = output_path(spark, f"{name}_lap_table", base_dir)
    source = table_path(base_dir, "lap_records")
    # A stream reads folders; whether the table is a single file, Spark's own file system knows.
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source)
    is_file = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile()
    folder, glob = source.rsplit("/", 1) if is_file else (source, None)
    live.run_lap_stream(
        spark, folder, table, output_path(spark, f"{name}_checkpoint", base_dir), results, file_glob=glob
    )
    return table


def stream_lap_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the landed lap table current from lap_records read as a stream."""
    table = _stream(spark, base_dir, "stream_lap_records", [])
    return landing.read_lap_table(spark, table).select(*LANDED_COLUMNS)


def _live(spark: SparkSession, base_dir: str, name: str, derive) -> DataFrame:
    result = live.LiveResult(output_path(spark, f"{name}_result", base_dir), derive)
    _stream(spark, base_dir, name, [result])
    return result.read(spark)


def live_wet_onset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wet-tyre onset per race, kept current from the record stream."""
    return _live(spark, base_dir, "live_wet_onset", cleaning.wet_onset).select(*RACE_KEY, "onset")


def live_clean_laps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean laps kept current from the record stream; touched races are re-judged whole."""
    return _live(spark, base_dir, "live_clean_laps", cleaning.clean_laps).select(*LAP_COLUMNS)


def live_stints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stint summaries kept current from the record stream."""
    df = _live(spark, base_dir, "live_stints", lambda laps: tables.stints_table(cleaning.clean_laps(laps)))
    return df.select(*STINT_COLUMNS)


def live_pit_stops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pit stops kept current from the record stream, in-laps and out-laps paired in any order."""
    df = _live(spark, base_dir, "live_pit_stops", tables.pit_stops_table)
    return df.select(*PIT_STOP_COLUMNS)


def live_pit_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-race pit loss kept current from the record stream."""
    events = events_of(spark, base_dir)

    def derive(laps: DataFrame) -> DataFrame:
        usable = pitloss.usable_laps(laps, calendar.pace_cutoffs(events))
        # A few rows per driver, read for the pace around each stop and for its price.
        stops = stored(pitloss.green_stops(usable), "green-stops")
        return pitloss.pit_loss(
            pitloss.stop_losses(stops, pitloss.stop_reference_pace(stops, pitloss.normal_laps(usable)))
        )

    return _live(spark, base_dir, "live_pit_loss", derive).select(*RACE_KEY, "n_stops", "median_loss", "sd_loss")
