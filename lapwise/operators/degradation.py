"""Tyre wear models: separating fuel burn from tyre degradation, and the curves that show it.

Three specifications are fitted for every race in one job:
  * naive per-compound fit: time ~ 1 + lap + age per race and compound, kept to show
    how lap number and tyre age confound each other within a stint;
  * race progress fit: time ~ driver + lap + age x compound per race, one fuel term
    and one wear slope per dry compound;
  * compound pace fit: the race progress fit with fresh-tyre offsets against HARD,
    restricted to compounds with enough stints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.expressions import DRY_COMPOUNDS
from lapwise.operators import regression as reg
from lapwise.operators.ordering import group_medians, join_groups, ranked
from lapwise.sources.schema import DRIVER_KEY, RACE_KEY
from lapwise.sources.workspace import stored

MIN_STINTS = 5
MIN_FIT_LAPS = 20
CURVE_MIN_LAPS = 3
CURVE_MIN_DRIVERS = 3
CURVE_MIN_POINTS = 5
RAW_CURVE_MIN_POINTS = 2
# Fewest clean laps a stint needs before its pace drift is reported.
MIN_DRIFT_LAPS = 5
RC = RACE_KEY + ["compound"]


def stint_support(dry: DataFrame, min_stints: int = MIN_STINTS) -> DataFrame:
    """Distinct stints per race and dry compound, and whether they reach the support minimum."""
    return (
        dry.groupBy(*RC)
        .agg(F.count_distinct("driver", "stint").alias("n_stints"))
        .withColumn("supported", F.col("n_stints") >= min_stints)
    )


def _age(c: str):
    return F.when(F.col("compound") == c, F.col("tyre_life")).otherwise(F.lit(0))


def per_compound_fit(dry: DataFrame, min_laps: int = MIN_FIT_LAPS) -> DataFrame:
    """Naive fit per race and compound: time = a + b_fuel * lap + b_deg * age, uncentred, 3 dp."""
    features = {"one": F.lit(1.0), "lap": F.col("lap_number"), "age": F.col("tyre_life")}
    size = dry.groupBy(*RC).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_distinct("driver", "stint").alias("stints"),
        F.try_divide(
            F.regr_sxy("tyre_life", "lap_number"),
            F.sqrt(F.regr_sxx("tyre_life", "lap_number") * F.regr_syy("tyre_life", "lap_number")),
        ).alias("_corr"),
    ).filter(F.col("laps") >= min_laps)
    sums = reg.group_sums(dry, RC, "lap_time_seconds", features).join(size.select(*RC), RC, "left_semi")
    coef = reg.solve_groups(sums, RC, list(features), drop_constant=False)
    wide = coef.groupBy(*RC).agg(
        F.max(F.when(F.col("term") == "lap", F.col("estimate"))).alias("_fuel"),
        F.max(F.when(F.col("term") == "age", F.col("estimate"))).alias("_deg"),
        F.bool_or("rank_deficient").alias("rank_deficient"),
    )
    return size.join(wide, RC, "inner").select(
        *RC,
        "laps",
        "stints",
        F.round("_corr", 3).alias("corr"),
        F.round("_fuel", 3).alias("b_fuel"),
        F.round("_deg", 3).alias("b_deg"),
        "rank_deficient",
    )


#: Terms of the race progress fit, in the order of its covariances.
PROGRESS_TERMS = ["fuel", *DRY_COMPOUNDS]


def race_progress_solution(dry: DataFrame) -> DataFrame:
    """The race progress fit with the covariances of each term with all PROGRESS_TERMS."""
    features = {"fuel": F.col("lap_number")}
    features.update({c: _age(c) for c in DRY_COMPOUNDS})
    sums = reg.group_sums(dry, RACE_KEY, "lap_time_seconds", features, unit="driver")
    return reg.solve_groups(sums, RACE_KEY, PROGRESS_TERMS)


def race_progress_fit(dry: DataFrame) -> DataFrame:
    """Joint fit per race with driver effects: one 'fuel' term and a wear slope per dry compound."""
    return race_progress_solution(dry).drop("covariance")


def compound_separation(solution: DataFrame, support: DataFrame, min_stints: int = MIN_STINTS) -> DataFrame:
    """Per race and pair of well-supported compounds, whether their wear slopes really differ.

    Both slopes share the fuel term of one fit, so the error of their difference takes their
    covariance into account. They count as separated beyond two standard errors; without
    spare observations the error is null, and so is the verdict.
    """
    enough = support.filter(F.col("n_stints") >= min_stints).select(*RACE_KEY, F.col("compound").alias("term"))
    slope = F.struct(F.array_position(F.lit(PROGRESS_TERMS), F.col("term")).cast("int").alias("at"), "term", "estimate", "covariance")
    # A race has one entry for each dry compound at most.
    races = solution.join(enough, [*RACE_KEY, "term"]).groupBy(*RACE_KEY).agg(F.sort_array(F.collect_list(slope)).alias("_all"))
    pairs = races.select(*RACE_KEY, "_all", F.explode("_all").alias("a")).select(*RACE_KEY, "a", F.explode("_all").alias("b"))
    a, b = F.col("a"), F.col("b")
    variance = a["covariance"][a["at"] - 1] + b["covariance"][b["at"] - 1] - 2 * a["covariance"][b["at"] - 1]
    return (
        pairs.filter(a["at"] < b["at"])
        .select(
            *RACE_KEY,
            a["term"].alias("compound_a"),
            b["term"].alias("compound_b"),
            (a["estimate"] - b["estimate"]).alias("difference"),
            F.when(variance.isNotNull(), F.sqrt(F.greatest(variance, F.lit(0.0)))).alias("se"),
        )
        .withColumn("separated", F.abs("difference") > 2 * F.col("se"))
    )


def degradation_rates(fit: DataFrame, support: DataFrame, min_stints: int = MIN_STINTS) -> DataFrame:
    """Wear slope and its standard error (3 dp) for compounds backed by enough stints."""
    slopes = fit.filter(F.col("term").isin(DRY_COMPOUNDS)).withColumnRenamed("term", "compound")
    return (
        slopes.join(support, RC, "inner")
        .filter(F.col("n_stints") >= min_stints)
        .select(
            *RC,
            F.col("n_stints").alias("stints"),
            F.round("estimate", 3).alias("b_deg"),
            F.round("se", 3).alias("se"),
        )
    )


def dry_races(dry: DataFrame) -> DataFrame:
    """Races with at least one dry clean lap."""
    return dry.select(*RACE_KEY).distinct()


def degradation_matrix(races: DataFrame, slopes: DataFrame) -> DataFrame:
    """Race by compound table of wear slopes (rows of year, gp, compound, slope); absent cells null."""
    wide = slopes.groupBy(*RACE_KEY).agg(
        *[F.max(F.when(F.col("compound") == c, F.col("slope"))).alias(c.lower()) for c in DRY_COMPOUNDS]
    )
    return races.join(wide, RACE_KEY, "left").select(*RACE_KEY, "soft", "medium", "hard")


def excluded_compounds(races: DataFrame, rates: DataFrame) -> DataFrame:
    """Race and dry compound pairs with no reported wear rate, compounds never used included."""
    grid = races.select(*RACE_KEY, F.explode(F.array(*[F.lit(c) for c in DRY_COMPOUNDS])).alias("compound"))
    return grid.join(rates.select(*RC), RC, "left_anti")


#: Compounds with a fresh-tyre offset in the compound pace fit; HARD is what they compare with.
OFFSET_COMPOUNDS = ["SOFT", "MEDIUM"]
#: Terms of that fit, in the order of its covariances.
PACE_TERMS = ["fuel", *[f"age_{c}" for c in DRY_COMPOUNDS], *[f"base_{c}" for c in OFFSET_COMPOUNDS]]


def compound_pace_solution(dry: DataFrame, support: DataFrame) -> DataFrame:
    """The compound pace fit with the covariances of each term with all PACE_TERMS."""
    columns = [F.col("lap_number"), *[_age(c) for c in DRY_COMPOUNDS], *[F.when(F.col("compound") == c, 1.0).otherwise(0.0) for c in OFFSET_COMPOUNDS]]
    flags = support.groupBy(*RACE_KEY).agg(
        *[
            F.coalesce(F.bool_or(F.when(F.col("compound") == c, F.col("supported"))), F.lit(False)).alias(f"_sup_{c}")
            for c in DRY_COMPOUNDS
        ]
    )
    active = ["_on"] + [f"_sup_{c}" for c in DRY_COMPOUNDS] + [f"_sup_{c}" for c in OFFSET_COMPOUNDS]
    sums = (
        reg.group_sums(dry, RACE_KEY, "lap_time_seconds", dict(zip(PACE_TERMS, columns, strict=True)), unit="driver")
        .join(flags, RACE_KEY, "inner")
        .withColumn("_on", F.lit(True))
    )
    return reg.solve_groups(sums, RACE_KEY, PACE_TERMS, active_cols=active)


def slope_covariances(solution: DataFrame) -> DataFrame:
    """Per race and compound with a wear slope: its covariances with those of DRY_COMPOUNDS."""
    slopes = solution.filter(F.col("term").startswith("age_"))
    return slopes.select(*RACE_KEY, F.substring("term", 5, 9).alias("compound"), F.slice("covariance", 2, 3).alias("covariance"))


def compound_pace_fit(dry: DataFrame, support: DataFrame, solution: DataFrame | None = None) -> DataFrame:
    """Wear slopes and fresh-tyre offsets against HARD per race, for supported compounds only.

    Unsupported compounds add no columns but keep their rows in the fit. `solution` is the
    fit's own result where a caller has it already.
    """
    coef = solution if solution is not None else compound_pace_solution(dry, support)
    per_race = coef.groupBy(*RACE_KEY).agg(
        F.bool_or("rank_deficient").alias("rank_deficient"),
        *[F.max(F.when(F.col("term") == name, F.col("estimate"))).alias(f"_e_{name}") for name in PACE_TERMS],
        *[F.max(F.when(F.col("term") == name, F.col("se"))).alias(f"_s_{name}") for name in PACE_TERMS],
    )
    supported = support.filter(F.col("supported")).select(*RC)
    deg = F.col("_deg")
    rows = supported.join(per_race, RACE_KEY, "inner").select(
        *RC,
        F.coalesce(*[F.when(F.col("compound") == c, F.col(f"_e_age_{c}")) for c in DRY_COMPOUNDS]).alias("_deg"),
        F.coalesce(*[F.when(F.col("compound") == c, F.col(f"_s_age_{c}")) for c in DRY_COMPOUNDS]).alias("deg_se"),
        F.coalesce(*[F.when(F.col("compound") == c, F.col(f"_e_base_{c}")) for c in OFFSET_COMPOUNDS], F.lit(0.0)).alias("base"),
        # Without an offset in the fit there is no error; without spare laps it is unknown.
        F.coalesce(*[F.when((F.col("compound") == c) & F.col(f"_e_base_{c}").isNotNull(), F.struct(F.col(f"_s_base_{c}").alias("se"))) for c in OFFSET_COMPOUNDS], F.struct(F.lit(0.0).alias("se")))["se"].alias("base_se"),
        "rank_deficient",
    )
    return rows.select(*RC, deg.alias("deg"), "deg_se", "base", "base_se", "rank_deficient")


def offset_significance(pace: DataFrame) -> DataFrame:
    """Largest |base| / base_se over all races, from values rounded to 3 dp, and how many offsets count."""
    b, se = F.round("base", 3), F.round("base_se", 3)
    usable = pace.filter(se > 0)
    return usable.agg(
        F.max(F.abs(b) / se).alias("max_ratio"),
        F.count(F.lit(1)).alias("n_offsets"),
    )


def strategy_params(pace: DataFrame) -> DataFrame:
    """Wear slope per race and supported compound for strategy search, offsets set to zero."""
    return pace.select(*RC, "deg", F.lit(0.0).alias("base"))


def fuel_spread(per_compound: DataFrame, progress: DataFrame) -> DataFrame:
    """Least and greatest fuel coefficient across races, for the naive (A) and joint (B) fits."""
    a = per_compound.select(F.lit("A").alias("spec"), F.col("b_fuel").alias("v"))
    b = progress.filter(F.col("term") == "fuel").select(F.lit("B").alias("spec"), F.round("estimate", 3).alias("v"))
    return (
        a.unionByName(b)
        .filter(F.col("v").isNotNull())
        .groupBy("spec")
        .agg(F.min("v").alias("min_fuel"), F.max("v").alias("max_fuel"))
    )


def fuel_corrected_laps(dry: DataFrame, progress: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Dry laps with the race's fuel term removed, each driver shifted to the race's median pace.

    `extra` names further columns of `dry` to carry through (for example `stint`).
    """
    fuel = progress.filter(F.col("term") == "fuel").select(*RACE_KEY, F.col("estimate").alias("_b"))
    c = dry.join(fuel, RACE_KEY, "left").withColumn(
        "_c", F.col("lap_time_seconds") - F.coalesce(F.col("_b"), F.lit(0.0)) * F.col("lap_number")
    )
    # Corrected times hardly ever repeat, so a median that keeps all values would grow with the race.
    # One row per race, stored: its size is known, so that the laps need not be shuffled by race.
    race_med = stored(group_medians(c, RACE_KEY, "_c", "_race_med"), "race-medians")
    return (
        c.join(race_med, RACE_KEY, "inner")
        .withColumn("_drv_med", F.median("_c").over(Window.partitionBy(*DRIVER_KEY)))
        .select(
            *DRIVER_KEY,
            "lap_number",
            "compound",
            "tyre_life",
            "lap_time_seconds",
            (F.col("_c") + F.col("_race_med") - F.col("_drv_med")).alias("corrected"),
            *(extra or []),
        )
    )


def stint_pace_drift(corrected: DataFrame, min_laps: int = MIN_DRIFT_LAPS) -> DataFrame:
    """Per stint, the slope of fuel-corrected lap time on tyre age, ranked within race and compound.

    With fuel burn removed, what is left of a stint's lap-time trend is tyre wear plus
    the driver's management of it, so a lower drift means the driver kept the tyres
    alive longer. `corrected` holds (year, gp, driver, stint, compound, tyre_life,
    corrected). The slope is Spark's `regr_slope` aggregate (partial aggregation, one
    shuffle on the stint key); stints with fewer than `min_laps` laps or a single tyre
    age have no slope and are left out.
    """
    per_stint = (
        corrected.filter(F.col("tyre_life").isNotNull() & F.col("corrected").isNotNull())
        .groupBy(*DRIVER_KEY, "stint", "compound")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.min("tyre_life").alias("first_age"),
            F.max("tyre_life").alias("last_age"),
            F.regr_slope(F.col("corrected"), F.col("tyre_life").cast("double")).alias("drift"),
            F.avg("corrected").alias("mean_corrected"),
        )
        .filter((F.col("laps") >= min_laps) & F.col("drift").isNotNull())
    )
    return ranked(per_stint, RC, "drift", "drift_rank", "stints_ranked").select(
        *DRIVER_KEY,
        "stint",
        "compound",
        F.col("laps").cast("long"),
        "first_age",
        "last_age",
        "drift",
        "mean_corrected",
        "drift_rank",
        "stints_ranked",
    )


def age_curve(
    dry: DataFrame,
    min_laps: int = CURVE_MIN_LAPS,
    min_drivers: int = CURVE_MIN_DRIVERS,
    approximate: bool = False,
) -> DataFrame:
    """Median time per race, dry compound and tyre age, where enough laps and drivers support it.

    Medians are taken apart from the count of drivers: in one aggregate, Spark would keep the
    values of every driver by themselves and merge them in the task that holds the group. So
    `dry` is read twice and should be a stored table.
    """
    times, ages = "lap_time_seconds", RC + ["tyre_life"]
    med = F.percentile_approx(times, 0.5, 10000) if approximate else F.median(times)
    medians = dry.groupBy(*ages).agg(med.cast("double").alias("median_time"))
    return join_groups(_curve_support(dry, min_laps, min_drivers), medians, ages).select(*ages, "median_time", "laps", "drivers")


def _curve_support(laps: DataFrame, min_laps: int, min_drivers: int) -> DataFrame:
    """Laps and drivers of each point of an age curve that has enough of both."""
    return (
        laps.groupBy(*RC, "tyre_life")
        .agg(F.count(F.lit(1)).alias("laps"), F.count_distinct("driver").alias("drivers"))
        .filter((F.col("laps") >= min_laps) & (F.col("drivers") >= min_drivers))
    )


def corrected_age_curve(corrected: DataFrame, min_laps: int = CURVE_MIN_LAPS, min_drivers: int = CURVE_MIN_DRIVERS) -> DataFrame:
    """The age curve of fuel-corrected times, with the same support rules.

    The laps are shuffled once, by point, and put in order there. A point has one lap of each
    stint of a race at most, however long the race is; Spark sorts on disk if need be.
    """
    ages, value = RC + ["tyre_life"], "corrected"
    point = Window.partitionBy(*ages)
    known = F.count(value).over(point)
    place = F.row_number().over(point.orderBy(F.col(value).asc_nulls_last()))
    new_driver = F.row_number().over(Window.partitionBy(*ages, "driver").orderBy(value)) == 1
    placed = corrected.select(*ages, "driver", value).repartition(*ages).withColumn("_new", new_driver).withColumn("_known", known).withColumn("_place", place)
    # The one or two places in the middle, counted from 1.
    middle = (F.col("_place") >= F.ceil(F.col("_known") / 2)) & (F.col("_place") <= F.floor(F.col("_known") / 2) + 1)
    return (
        placed.groupBy(*ages)
        .agg(F.avg(F.when(middle, F.col(value))).alias("median_time"), F.count(F.lit(1)).alias("laps"), F.count_if("_new").alias("drivers"))
        .filter((F.col("laps") >= min_laps) & (F.col("drivers") >= min_drivers))
    )


def raw_age_curve(laps: DataFrame, min_laps: int = CURVE_MIN_LAPS, min_points: int = RAW_CURVE_MIN_POINTS) -> DataFrame:
    """Median uncleaned time per race, dry compound and age; support counts untimed laps too."""
    points = (
        laps.filter(F.col("compound").isin(DRY_COMPOUNDS) & F.col("tyre_life").isNotNull())
        .groupBy(*RC, "tyre_life")
        .agg(F.median("lap_time_seconds").alias("median_time"), F.count(F.lit(1)).alias("laps"))
        .filter((F.col("laps") >= min_laps) & F.col("median_time").isNotNull())
    )
    long_enough = points.groupBy(*RC).agg(F.count(F.lit(1)).alias("_pts")).filter(F.col("_pts") >= min_points)
    return points.join(long_enough.select(*RC), RC, "left_semi")


def curve_slopes(curves: DataFrame, min_points: int = CURVE_MIN_POINTS) -> DataFrame:
    """Straight line through each age curve (rows with a `view` column): slope and fitted end values."""
    slope = F.regr_slope("median_time", "tyre_life")
    icpt = F.regr_intercept("median_time", "tyre_life")
    return (
        curves.groupBy(*RC, "view")
        .agg(
            slope.alias("_s"),
            icpt.alias("_i"),
            F.min("tyre_life").alias("_lo"),
            F.max("tyre_life").alias("_hi"),
            F.count(F.lit(1)).alias("points"),
        )
        .filter(F.col("points") >= min_points)
        .select(
            *RC,
            "view",
            F.round("_s", 3).alias("slope"),
            (F.col("_i") + F.col("_s") * F.col("_lo")).alias("fit_start"),
            (F.col("_i") + F.col("_s") * F.col("_hi")).alias("fit_end"),
            "points",
        )
    )


def slope_comparison(slopes: DataFrame) -> DataFrame:
    """Clean ('raw') and fuel-corrected curve slopes side by side."""
    return slopes.groupBy(*RC).agg(
        F.max(F.when(F.col("view") == "raw", F.col("slope"))).alias("raw_slope"),
        F.max(F.when(F.col("view") == "corrected", F.col("slope"))).alias("corrected_slope"),
    )


def observed_max_age(dry: DataFrame) -> DataFrame:
    """Oldest tyre age run on clean laps per race and dry compound."""
    return dry.groupBy(*RC).agg(F.max("tyre_life").alias("max_age"))


def degradation_vs_thirds(rates: DataFrame, thirds: DataFrame) -> DataFrame:
    """Model wear rate beside the model-free late-minus-early pace, and whether their signs agree."""
    same = ((F.col("b_deg") > 0) & (F.col("late_minus_early") > 0)) | (
        (F.col("b_deg") < 0) & (F.col("late_minus_early") < 0)
    )
    return rates.join(thirds, RC, "inner").select(
        *RC, "b_deg", "late_minus_early", F.coalesce(same, F.lit(False)).alias("same_sign")
    )


def tyre_cliff(corrected: DataFrame, curve: DataFrame, support: DataFrame, min_ages: int = 3) -> DataFrame:
    """Per race and well-supported compound, the tyre age from which on wear bends most, and
    whether it really turns worse there.

    `corrected` are fuel-corrected laps, `curve` their age curve, which says which ages count.
    Two joined lines are fitted for a bend at every age that has `min_ages` ages on either side.
    Laps are summed up by age once; what a fit needs follows from running sums over the ages,
    so the number of bends tried costs nothing.
    """
    supported = support.filter("supported").select(*RC)
    y, x = F.col("corrected"), F.col("tyre_life").cast("double")
    ages = (
        corrected.join(supported, RC, "left_semi")
        .join(curve.select(*RC, "tyre_life"), [*RC, "tyre_life"], "left_semi")
        .groupBy(*RC, "tyre_life")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean"), F.var_pop(y).alias("var"))
    )
    # A group has one row for each tyre age at most.
    group = Window.partitionBy(*RC)
    older = group.orderBy("tyre_life").rowsBetween(1, Window.unboundedFollowing)
    up_to = group.orderBy("tyre_life").rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("n")
    centred = (
        ages.withColumn("laps", F.sum("n").over(group))
        .withColumn("centre", F.sum(n * x).over(group) / F.col("laps"))
        .withColumn("u", x - F.col("centre"))
        .withColumn("v", F.col("mean") - F.sum(n * F.col("mean")).over(group) / F.col("laps"))
    )
    u, v = F.col("u"), F.col("v")
    sums = centred.select(
        *RC, "tyre_life", "laps", (F.col("tyre_life") - F.col("centre")).alias("k"),
        F.count(F.lit(1)).over(up_to).alias("ages_before"), F.count(F.lit(1)).over(older).alias("ages_after"),
        F.sum(n * u * u).over(group).alias("uu"), F.sum(n * u * v).over(group).alias("uv"), F.sum(n * (v * v + F.col("var"))).over(group).alias("vv"),
        *[F.sum(n * value).over(older).alias(name) for name, value in {"s1": F.lit(1.0), "su": u, "suu": u * u, "sv": v, "suv": u * v}.items()],
    ).filter((F.col("ages_before") >= min_ages) & (F.col("ages_after") >= min_ages))
    # Sums with the bent term max(age - k, 0), centred like the others.
    bent = sums.selectExpr(
        *RC, "tyre_life", "laps", "uu", "uv", "vv", "suu - k * su AS uh", "suv - k * sv AS hv",
        "suu - 2 * k * su + k * k * s1 - (su - k * s1) * (su - k * s1) / laps AS hh",
    ).withColumn("det", F.col("uu") * F.col("hh") - F.col("uh") * F.col("uh"))
    fits = bent.selectExpr(*RC, "tyre_life", "laps", "uu", "uv", "vv", "hv", "det", "(uv * hh - hv * uh) / det AS before", "(hv * uu - uv * uh) / det AS bend")
    fits = fits.withColumn("rss", F.greatest(F.expr("vv - before * uv - bend * hv"), F.lit(0.0)))
    # Sums of squares that differ only by rounding are equal; the lowest age then wins.
    best = fits.groupBy(*RC).agg(F.min_by(F.struct("*"), F.struct(F.round("rss", 9), "tyre_life")).alias("f")).select("f.*")
    return best.withColumn("bend_se", F.expr("sqrt(uu / det * rss / (laps - 3))")).select(
        *RC, F.col("tyre_life").alias("cliff_age"), F.col("before").alias("slope_before"), (F.col("before") + F.col("bend")).alias("slope_after"),
        "bend_se", F.col("laps").cast("long"), (F.col("bend") > 2 * F.col("bend_se")).alias("is_cliff"),
    )
