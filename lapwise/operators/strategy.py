"""Stop-strategy ranking under a wear and pit-loss cost model.

A plan for n stops is a list of stop laps s1 < ... < sn, so the stints have lengths
that are the differences of [0, s1, ..., sn, N], each at least MIN_STINT laps, and an
ordered choice of n + 1 of the race's compounds, at least two of them different.

    cost = n * pit + sum over stints of (base * L + deg * L * (L + 1) / 2)

Costs are evaluated from per-compound integer totals (laps and triangular sums on
each compound) in a fixed compound order, so plans that are permutations of each
other get bit-identical costs and tie exactly. Ties go to the smallest stop list,
position by position, then to compounds in SOFT < MEDIUM < HARD order.

Best plans come from the search in `planning`, whose work does not grow with the number
of stops. Full enumeration (`strategy_costs`) is there for the one- and two-stop plan tables.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.expressions import DRY_COMPOUNDS, WET_COMPOUNDS, compound_rank
from lapwise.operators.planning import MIN_STINT, best_calls, cheapest_plans, plans_by_stops
from lapwise.sources.schema import DRIVER_KEY, RACE_KEY
from lapwise.sources.workspace import stored

DEFAULT_COUNTS = (1, 2)
WINDOW_TOLERANCE_S = 1.0


def _spread(df: DataFrame, *cols) -> DataFrame:
    """Hash-spread rows that are small in bytes but about to be exploded into many.

    An explicit partition count (the session's for shuffles, which is set to suit the data)
    keeps adaptive execution from coalescing the byte-small input back into one task, and
    spreading by more than the race key keeps one long race from landing on one core.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols)


def race_setup(race_length: DataFrame, params: DataFrame) -> DataFrame:
    """Per race: N, the compounds it may use (in S, M, H order) and their coefficients by rank.

    `params` has (year, gp, compound, deg, base); compounds without a slope are left out.
    """
    p = params.filter(F.col("deg").isNotNull() & F.col("compound").isin(DRY_COMPOUNDS)).withColumn(
        "_r", compound_rank(F.col("compound"))
    )
    per_race = p.groupBy(*RACE_KEY).agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_r", "compound"))), lambda s: s["compound"]).alias(
            "race_compounds"
        ),
        *[F.max(F.when(F.col("_r") == i, F.col("deg"))).alias(f"_d{i}") for i in range(3)],
        *[F.max(F.when(F.col("_r") == i, F.col("base"))).alias(f"_b{i}") for i in range(3)],
    )
    return race_length.select(*RACE_KEY, "n_laps").join(per_race, RACE_KEY, "inner").select(
        *RACE_KEY,
        "n_laps",
        "race_compounds",
        F.array(*[F.coalesce(F.col(f"_d{i}"), F.lit(0.0)) for i in range(3)]).alias("degs"),
        F.array(*[F.coalesce(F.col(f"_b{i}"), F.lit(0.0)) for i in range(3)]).alias("bases"),
    )


def _tri(length: Column) -> Column:
    return (length.cast("long") * (length.cast("long") + 1)) / 2


def _totals(compounds: Column, lengths: Column, stints: int) -> tuple[list[Column], list[Column]]:
    """Per compound rank: total laps and total triangular sums over a plan's stints, at most so many.

    Written out stint by stint, as tables of all plans have very many rows.
    """

    def total(compound: str, value: Callable[[Column], Column]) -> Column:
        on = [F.when(F.get(compounds, F.lit(k)) == compound, value(F.get(lengths, F.lit(k))).cast("long")).otherwise(F.lit(0).cast("long")) for k in range(stints)]
        return reduce(add, on)

    return [total(c, lambda n: n) for c in DRY_COMPOUNDS], [total(c, _tri) for c in DRY_COMPOUNDS]


def _stint_cost(laps: list[Column], tris: list[Column]) -> Column:
    """Sum over compounds, in fixed S, M, H order, of base * laps + deg * triangular sum."""
    terms = [
        F.col("bases")[i] * laps[i].cast("double") + F.col("degs")[i] * tris[i].cast("double")
        for i in range(3)
    ]
    return (terms[0] + terms[1]) + terms[2]


def _plan_cost(n: Column, pit: Column, laps: list[Column], tris: list[Column]) -> Column:
    return n.cast("double") * pit + _stint_cost(laps, tris)


def _ranks(compounds: Column) -> Column:
    return F.transform(compounds, lambda c: compound_rank(c))


def stop_candidates(race_length: DataFrame, counts=DEFAULT_COUNTS, min_stint: int = MIN_STINT, carried: tuple[str, ...] = ()) -> DataFrame:
    """Every legal stop list per race and stop count, with its stint lengths.

    `carried` names further columns of `race_length` to keep with each list.
    """
    out = None
    for n in counts:
        df = race_length.select(*RACE_KEY, "n_laps", *carried, F.array().cast("array<int>").alias("stops"), F.lit(0).alias("_m"))
        for k in range(1, n + 1):
            lo = F.col("_m") + min_stint
            hi = F.col("n_laps") - min_stint * (n - k + 1)
            df = (
                df.filter(lo <= hi)
                .select("*", F.explode(F.sequence(lo, hi)).alias("_s"))
                .select(*RACE_KEY, "n_laps", *carried, F.concat("stops", F.array("_s")).alias("stops"), F.col("_s").alias("_m"))
            )
            if k == 1:
                df = _spread(df, *RACE_KEY, "_m")
        df = df.filter(F.col("n_laps") - F.col("_m") >= min_stint)
        bounds = F.concat(F.array(F.lit(0)), F.col("stops"), F.array(F.col("n_laps")))
        lengths = F.transform(F.sequence(F.lit(1), F.lit(n + 1)), lambda i: bounds[i] - bounds[i - 1])
        df = df.select(*RACE_KEY, F.lit(n).alias("n_stops"), "stops", lengths.alias("lengths"), *carried)
        out = df if out is None else out.unionByName(df)
    return out


def compound_sequences(setup: DataFrame, counts=DEFAULT_COUNTS) -> DataFrame:
    """Every ordered list of n + 1 race compounds (repeats allowed) with at least two distinct."""
    out = None
    for n in counts:
        df = setup.select(*RACE_KEY, "race_compounds", F.array().cast("array<string>").alias("compounds"))
        for _ in range(n + 1):
            df = df.select(
                *RACE_KEY,
                "race_compounds",
                F.explode("race_compounds").alias("_c"),
                "compounds",
            ).select(*RACE_KEY, "race_compounds", F.concat("compounds", F.array("_c")).alias("compounds"))
        df = df.filter(F.size(F.array_distinct("compounds")) >= 2).select(
            *RACE_KEY, F.lit(n).alias("n_stops"), "compounds"
        )
        out = df if out is None else out.unionByName(df)
    return out


def strategy_costs(setup: DataFrame, pit: DataFrame, counts=DEFAULT_COUNTS, min_stint: int = MIN_STINT) -> DataFrame:
    """Cost of every legal plan per race and stop count (full enumeration).

    `pit` has (year, gp, pit). A race's compound sequences and coefficients are joined to it before
    its stops are listed, and only its first stops are spread: whole plans are never shuffled.
    """
    priced = setup.join(pit.filter(F.col("pit").isNotNull()), RACE_KEY, "inner")
    seqs = compound_sequences(priced, counts).groupBy(*RACE_KEY, "n_stops").agg(
        F.collect_list("compounds").alias("_seqs")
    )
    races = priced.join(seqs, RACE_KEY)
    cands = [stop_candidates(races.filter(F.col("n_stops") == n), (n,), min_stint, ("_seqs", "degs", "bases", "pit")) for n in counts]
    plans = reduce(DataFrame.unionByName, cands).select("*", F.explode("_seqs").alias("compounds")).drop("_seqs")
    laps, tris = _totals(F.col("compounds"), F.col("lengths"), max(counts) + 1)
    return plans.select(
        *RACE_KEY,
        F.col("n_stops").cast("int"),
        "stops",
        "compounds",
        "lengths",
        _plan_cost(F.col("n_stops"), F.col("pit"), laps, tris).alias("cost"),
    )


def best_strategies(setup: DataFrame, pit: DataFrame, counts=DEFAULT_COUNTS, min_stint: int = MIN_STINT) -> DataFrame:
    """Cheapest plan per race and stop count, for races with a measured pit loss."""
    priced = setup.join(pit.filter(F.col("pit").isNotNull()).select(*RACE_KEY, "pit"), RACE_KEY, "left_semi")
    wanted = F.array(*[F.lit(int(n)) for n in counts])
    return with_pit_cost(plans_by_stops(priced.withColumn("counts", wanted), min_stint), pit)


def with_pit_cost(plans: DataFrame, pit: DataFrame) -> DataFrame:
    """Add n * pit to each stint plan (pit per race in `pit`), giving the plan's full cost."""
    return plans.join(pit.filter(F.col("pit").isNotNull()).select(*RACE_KEY, "pit"), RACE_KEY, "inner").select(
        *RACE_KEY,
        F.col("n_stops").cast("int"),
        "stops",
        "compounds",
        "lengths",
        (F.col("n_stops").cast("double") * F.col("pit") + F.col("stint_cost")).alias("cost"),
    )


def stop_break_even(best: DataFrame, pit: DataFrame) -> DataFrame:
    """Preferred stop count, margin and break-even pit loss per race with one- and two-stop plans."""
    c = best.groupBy(*RACE_KEY).agg(
        F.max(F.when(F.col("n_stops") == 1, F.col("cost"))).alias("c1"),
        F.max(F.when(F.col("n_stops") == 2, F.col("cost"))).alias("c2"),
    ).filter(F.col("c1").isNotNull() & F.col("c2").isNotNull())
    return c.join(pit.select(*RACE_KEY, "pit"), RACE_KEY, "inner").select(
        *RACE_KEY,
        F.when(F.col("c1") <= F.col("c2"), 1).otherwise(2).alias("preferred"),
        F.abs(F.col("c1") - F.col("c2")).alias("margin"),
        ((F.col("c1") - F.col("pit")) - (F.col("c2") - 2 * F.col("pit"))).alias("break_even"),
        "pit",
    )


def plan_extrapolation(best: DataFrame, max_age: DataFrame) -> DataFrame:
    """Stints of each best plan longer than the oldest clean tyre age seen on their compound."""
    stints = best.select(
        *RACE_KEY, "n_stops", F.explode(F.arrays_zip("compounds", "lengths")).alias("_s")
    ).select(*RACE_KEY, "n_stops", F.col("_s.compounds").alias("compound"), F.col("_s.lengths").alias("_l"))
    over = F.col("_l") > F.coalesce(F.col("max_age"), F.lit(0))
    counted = (
        stints.join(max_age, RACE_KEY + ["compound"], "left")
        .groupBy(*RACE_KEY, "n_stops")
        .agg(F.count_if(over).cast("int").alias("over_stints"))
    )
    return counted.select(*RACE_KEY, F.col("n_stops").cast("int"), "over_stints", (F.col("over_stints") > 0).alias("extrapolates"))


def _list_text(arr: Column) -> Column:
    return F.concat(F.lit("["), F.array_join(arr, ", "), F.lit("]"))


def strategy_vs_actual(best: DataFrame, break_even: DataFrame, distribution: DataFrame, medians: DataFrame, extrapolation: DataFrame) -> DataFrame:
    """Model plans beside how many drivers actually stopped that often, and when."""
    counts = best.groupBy(*RACE_KEY).agg(F.count(F.lit(1)).alias("_plans"))
    key = RACE_KEY + ["n_stops"]
    joined = (
        best.join(break_even.select(*RACE_KEY, "preferred"), RACE_KEY, "left")
        .join(counts, RACE_KEY, "inner")
        .join(distribution.select(*key, F.col("drivers").alias("_drivers")), key, "left")
        .join(medians.select(*key, "median_laps"), key, "left")
        .join(extrapolation.select(*key, "extrapolates"), key, "left")
    )
    pick = F.when(F.col("preferred").isNotNull(), F.col("n_stops") == F.col("preferred")).otherwise(F.col("_plans") == 1)
    return joined.select(
        *RACE_KEY,
        "n_stops",
        _list_text(F.col("stops")).alias("model_stops"),
        F.array_join(F.transform("compounds", lambda c: F.substring(c, 1, 1)), "-").alias("compounds"),
        F.round("cost", 1).alias("cost_s"),
        F.coalesce(F.col("_drivers"), F.lit(0)).cast("long").alias("drivers"),
        F.coalesce(_list_text(F.col("median_laps")), F.lit("-")).alias("actual_median"),
        pick.alias("model_pick"),
        "extrapolates",
    )


def one_stop_curve(setup: DataFrame, pit: DataFrame, min_stint: int = MIN_STINT) -> DataFrame:
    """Least one-stop cost for each stop lap, over ordered pairs of different compounds."""
    costs = strategy_costs(setup, pit, counts=(1,), min_stint=min_stint)
    return costs.groupBy(*RACE_KEY, F.col("stops")[0].alias("stop_lap")).agg(F.min("cost").alias("cost"))


def relative_stop_cost(curve: DataFrame) -> DataFrame:
    """One-stop cost relative to the race's best stop lap; the least lap at the minimum is optimal."""
    best = curve.groupBy(*RACE_KEY).agg(
        F.min("cost").alias("_min"), F.min_by("stop_lap", F.struct("cost", "stop_lap")).alias("_opt")
    )
    return curve.join(best, RACE_KEY, "inner").select(
        *RACE_KEY,
        "stop_lap",
        "cost",
        (F.col("cost") - F.col("_min")).alias("rel_cost"),
        (F.col("stop_lap") == F.col("_opt")).alias("is_optimal"),
    )


def pit_window(relative: DataFrame, tolerance: float = WINDOW_TOLERANCE_S) -> DataFrame:
    """The unbroken run of stop laps around the optimum costing within `tolerance` of it.

    Gaps and islands: qualifying laps minus their rank give one id per consecutive run;
    only the optimum's run is kept, so a second cheap basin is left out.
    """
    w = Window.partitionBy(*RACE_KEY).orderBy("stop_lap")
    ok = relative.filter(F.col("rel_cost") <= tolerance).withColumn(
        "_island", F.col("stop_lap") - F.row_number().over(w)
    )
    runs = ok.groupBy(*RACE_KEY, "_island").agg(
        F.min("stop_lap").alias("window_start"),
        F.max("stop_lap").alias("window_end"),
        F.max(F.when(F.col("is_optimal"), F.col("stop_lap"))).alias("optimal_lap"),
    )
    return runs.filter(F.col("optimal_lap").isNotNull()).select(
        *RACE_KEY, "optimal_lap", "window_start", "window_end"
    )


def two_stop_gap(best: DataFrame, curve: DataFrame) -> DataFrame:
    """Best two-stop cost (rounded to 1 dp) minus the best one-stop cost (unrounded)."""
    two = best.filter(F.col("n_stops") == 2).select(*RACE_KEY, F.round("cost", 1).alias("_c2"))
    one = curve.groupBy(*RACE_KEY).agg(F.min("cost").alias("_c1"))
    return two.join(one, RACE_KEY, "inner").select(*RACE_KEY, (F.col("_c2") - F.col("_c1")).alias("gap"))


def strategy_what_if(scenarios: DataFrame, setup: DataFrame, measured_pit: DataFrame, min_stint: int = MIN_STINT) -> DataFrame:
    """Best plan for each requested scenario under its pit loss (requested, else measured).

    The best stint plan for n stops does not depend on the pit loss, which only adds
    n * pit to every plan, so each stop count is searched once per race and shared by
    all scenarios of that race. Any stop count that fits in the race can be asked for.
    """
    reqs = scenarios.join(measured_pit.select(*RACE_KEY, F.col("pit").alias("_measured")), RACE_KEY, "left").select(
        "scenario_id", *RACE_KEY, "n_stops", F.coalesce(F.col("pit_loss_s"), F.col("_measured")).alias("pit_used")
    ).filter(F.col("pit_used").isNotNull() & (F.col("n_stops") >= 1))
    asked = reqs.groupBy(*RACE_KEY).agg(F.collect_set("n_stops").alias("counts"))
    plans = plans_by_stops(setup.join(asked, RACE_KEY), min_stint)
    return reqs.join(plans, RACE_KEY + ["n_stops"], "inner").select(
        "scenario_id",
        *RACE_KEY,
        F.col("n_stops").cast("int"),
        "pit_used",
        "stops",
        "compounds",
        "lengths",
        (F.col("n_stops").cast("double") * F.col("pit_used") + F.col("stint_cost")).alias("cost"),
    )


def race_strategy_report(priced: DataFrame, break_even: DataFrame, best: DataFrame, window: DataFrame, gap: DataFrame) -> DataFrame:
    """One summary line per race with a pit window."""
    cheapest = best.groupBy(*RACE_KEY).agg(F.min("cost").alias("best_cost"))
    return (
        window.join(priced.select(*RACE_KEY, "median_loss", F.col("n_stops").alias("priced_stops")), RACE_KEY, "left")
        .join(break_even.select(*RACE_KEY, "preferred"), RACE_KEY, "left")
        .join(cheapest, RACE_KEY, "left")
        .join(gap, RACE_KEY, "left")
        .select(
            *RACE_KEY, "median_loss", "priced_stops", "preferred", "best_cost",
            "optimal_lap", "window_start", "window_end", "gap",
        )
    )


def pit_calls(laps: DataFrame, setup: DataFrame, pit: DataFrame, min_stint: int = MIN_STINT) -> DataFrame:
    """For every car after every lap, the cheapest way to finish from there.

    `laps` are current laps. A lap has no call if the car pits on it, if its tyre has no wear
    rate or age, or if no legal plan is left.

    Laps are not joined with their race, which would sort a whole race in one task: `best_calls`
    leaves out the states that a race has no answer for, and so their laps find none.
    """
    onward = Window.partitionBy(*DRIVER_KEY).orderBy("lap_number")
    used = [F.coalesce(F.max((F.col("compound") == c).cast("int")).over(onward), F.lit(0)) * 2**i for i, c in enumerate(DRY_COMPOUNDS)]
    priced = setup.join(pit.filter(F.col("pit").isNotNull()).select(*RACE_KEY, "pit"), RACE_KEY)
    states = (
        laps.select(*DRIVER_KEY, "lap_number", "compound", "pit_in_time", F.col("tyre_life").alias("age"), (used[0] + used[1] + used[2]).alias("used"))
        .filter(F.col("pit_in_time").isNull() & F.col("age").isNotNull() & F.col("compound").isin(DRY_COMPOUNDS))
        .select(*DRIVER_KEY, "lap_number", "used", compound_rank(F.col("compound")).alias("tyre"), "age")
    )
    # Read for the states of each race and for the cars in them.
    states = stored(states, "car-states")
    calls = best_calls(states, priced, min_stint)
    return states.join(calls, [*RACE_KEY, "lap_number", "used", "tyre", "age"]).select(
        *DRIVER_KEY, "lap_number", "stops_left", "next_stop", "next_compound", "cost"
    )


def _slopes() -> Column:
    """Map from compound to wear slope, without those that have none."""
    return F.map_from_arrays("race_compounds", F.transform("race_compounds", lambda c: F.element_at("degs", compound_rank(c) + 1)))


def _priced_stints(compounds: Column, lengths: Column, slopes: Column, pit: Column) -> Column:
    """Cost of any list of stints; null if a compound has no slope or there is no pit loss."""
    stints = F.zip_with(compounds, lengths, lambda c, n: slopes[c] * _tri(n))
    wear = F.aggregate(stints, F.lit(0.0), lambda total, x: total + x)
    return (F.size(lengths) - 1) * pit + wear


def driver_strategy_loss(laps: DataFrame, actual: DataFrame, setup: DataFrame, pit: DataFrame, min_share: float = 0.9) -> DataFrame:
    """What each driver's own stops and tyres cost under the model, beside the race's best plan.

    Drivers count whose last timed lap is at least `min_share` of the race; the last stint of a
    lapped car is taken to the finish. A stint's compound is the one most of its laps were on.
    """
    priced = setup.join(pit.filter(F.col("pit").isNotNull()).select(*RACE_KEY, "pit"), RACE_KEY)
    best = cheapest_plans(priced).select(*RACE_KEY, F.col("cost").alias("best_cost"))
    last = laps.groupBy(*DRIVER_KEY).agg(F.max(F.when(F.col("lap_time_seconds").isNotNull(), F.col("lap_number"))).alias("last"))
    own = (
        last.join(priced.join(best, RACE_KEY).withColumn("slopes", _slopes()), RACE_KEY)
        .filter(F.col("last") >= min_share * F.col("n_laps"))
        .join(actual, DRIVER_KEY, "left")
        .withColumn("stops", F.filter(F.coalesce("stops", F.array().cast("array<int>")), lambda s: s < F.col("last")))
    )
    # The stint of a lap is the number of stops before it: a join by driver, not by ranges.
    on_stint = laps.join(own.select(*DRIVER_KEY, "stops"), DRIVER_KEY).select(
        *DRIVER_KEY, F.size(F.filter("stops", lambda s: s < F.col("lap_number"))).alias("part"), "compound"
    )
    names = [*DRY_COMPOUNDS, *WET_COMPOUNDS]
    counts = [F.struct(F.count_if(F.col("compound") == c).alias("laps"), F.lit(-i).alias("order"), F.lit(c).alias("compound")) for i, c in enumerate(names)]
    mode = on_stint.groupBy(*DRIVER_KEY, "part").agg(F.greatest(*counts).alias("most")).filter("most.laps > 0")
    tyres = mode.groupBy(*DRIVER_KEY).agg(F.transform(F.sort_array(F.collect_list(F.struct("part", "most.compound"))), lambda x: x["compound"]).alias("compounds"))
    bounds = F.concat(F.array(F.lit(0)), "stops", F.array("n_laps"))
    lengths = F.transform(F.sequence(F.lit(1), F.size("stops") + 1), lambda i: bounds[i] - bounds[i - 1])
    cost = _priced_stints(F.col("compounds"), lengths, F.col("slopes"), F.col("pit"))
    return (
        own.join(tyres, DRIVER_KEY)
        .filter(F.size("compounds") == F.size("stops") + 1)
        .withColumn("cost", cost)
        .filter(F.col("cost").isNotNull())
        .select(*DRIVER_KEY, "stops", "compounds", "cost", "best_cost", F.round(F.col("cost") - F.col("best_cost"), 3).alias("lost"))
    )


def preseason_plans(listings: DataFrame, setup: DataFrame, pit: DataFrame) -> DataFrame:
    """A plan for each listed race from the latest earlier season of the same event, and what it
    cost under the race's own wear and pit loss once these are known.

    `listings` has (year, gp, scheduled_laps). An earlier race serves if it has a pit loss and
    wear slopes of two compounds, whether it is listed or not.
    """
    known = setup.join(pit.filter(F.col("pit").isNotNull()).select(*RACE_KEY, "pit"), RACE_KEY)
    serves = F.when(F.size("race_compounds") >= 2, F.struct(F.col("year").alias("base_year"), "race_compounds", "degs", "bases", "pit"))
    model = known.select(*RACE_KEY, serves.alias("model"), F.struct(_slopes().alias("slopes"), "race_compounds", "degs", "bases", "pit").alias("own"))
    earlier = Window.partitionBy("gp").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    races = (
        listings.select(*RACE_KEY, F.col("scheduled_laps").alias("n_laps"), F.lit(True).alias("listed"))
        .join(model, RACE_KEY, "full_outer")
        .withColumn("base", F.last("model", ignorenulls=True).over(earlier))
        .filter(F.col("listed") & F.col("n_laps").isNotNull() & F.col("base").isNotNull())
    )
    planned = cheapest_plans(races.select(*RACE_KEY, "n_laps", "base.*"))
    own_best = cheapest_plans(races.filter("own is not null").select(*RACE_KEY, "n_laps", "own.*")).select(*RACE_KEY, F.col("cost").alias("own_cost"))
    actual = _priced_stints(F.col("compounds"), F.col("lengths"), F.col("own.slopes"), F.col("own.pit"))
    return (
        planned.join(races.select(*RACE_KEY, "base.base_year", "own"), RACE_KEY)
        .join(own_best, RACE_KEY, "left")
        .withColumn("actual_cost", actual)
        .select(
            *RACE_KEY, "base_year", "stops", "compounds", F.col("cost").alias("planned_cost"), "actual_cost",
            F.round(F.col("actual_cost") - F.col("own_cost"), 3).alias("regret"),
        )
    )
