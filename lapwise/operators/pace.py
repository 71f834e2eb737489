"""Comparing drivers over a season, though they met in different races.

Pace is fitted as race effect plus driver effect, each lap counting once. Only drivers who took
part in several races link them, so the fit comes down to one unknown per linked race. These are
found by conjugate gradients, with joins and sums over the table of (race, driver) means: no task
ever holds a season, and each round's few numbers per race are written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.sources.schema import RACE_KEY
from lapwise.sources.workspace import stored

#: Change of a race effect, in seconds, below which the fit counts as found.
TOLERANCE_S = 1e-7

SEASON_DRIVER = ["year", "driver"]


def linked_groups(links: DataFrame, races: DataFrame) -> DataFrame:
    """`races` with the least `group` of all races that share drivers with them, also through
    others. `links` has a row for each race of a driver with several."""
    while True:
        spread = links.join(races, RACE_KEY).withColumn("least", F.min("group").over(Window.partitionBy(*SEASON_DRIVER)))
        least = spread.groupBy(*RACE_KEY).agg(F.min("least").alias("least"))
        after = stored(races.join(least, RACE_KEY, "left").select(*RACE_KEY, F.least("group", "least").alias("group"), (F.col("least") < F.col("group")).alias("moved")), "linked-races")
        races = after.select(*RACE_KEY, "group")
        if after.filter("moved").isEmpty():
            return races


def _with_season_sums(rows: DataFrame, **sums: str) -> DataFrame:
    totals = rows.groupBy("year").agg(*[F.sum(F.expr(term)).alias(name) for name, term in sums.items()])
    return rows.join(totals, "year")


def race_effects(links: DataFrame) -> DataFrame:
    """The effect of each linked race, up to a constant per linked group.

    `links` has each such driver's laps `n` and mean pace `mean` in a race, and over the season
    `all_n` and `all_mean`.
    """
    ratio = lambda a, b: f"coalesce({a} / nullif({b}, 0), 0)"
    own = links.groupBy(*RACE_KEY).agg(F.sum(F.expr("n * (1 - n / all_n)")).alias("d"), F.sum(F.expr("n * (mean - all_mean)")).alias("r"))
    state = stored(own.selectExpr(*RACE_KEY, "d", "0D AS effect", "r", "r / d AS p"), "race-effects")
    while (state.agg(F.max(F.abs(F.col("r") / F.col("d")))).first()[0] or 0.0) > TOLERANCE_S:
        met = links.select(*RACE_KEY, "driver", "n", "all_n").join(state.select(*RACE_KEY, "p"), RACE_KEY)
        driver_mean = F.sum(F.col("n") * F.col("p")).over(Window.partitionBy(*SEASON_DRIVER)) / F.col("all_n")
        image = met.withColumn("rest", F.col("n") * (F.col("p") - driver_mean)).groupBy(*RACE_KEY).agg(F.sum("rest").alias("q"))
        step = _with_season_sums(state.join(image, RACE_KEY), rz="r * r / d", pq="p * q")
        moved = step.selectExpr(*RACE_KEY, "d", "p", "rz", f"effect + {ratio('rz', 'pq')} * p AS effect", f"r - {ratio('rz', 'pq')} * q AS r")
        turned = _with_season_sums(moved, new_rz="r * r / d")
        state = stored(turned.selectExpr(*RACE_KEY, "d", "effect", "r", f"r / d + {ratio('new_rz', 'rz')} * p AS p"), "race-effects")
    return state.select(*RACE_KEY, "effect")


def season_driver_pace(laps: DataFrame) -> DataFrame:
    """Each driver's pace in a season against the mean of all drivers they can be compared with.

    `laps` has the `pace` of each lap. Columns: year, driver, linked_group (the least driver
    name among the linked races), effect (seconds a lap, negative is faster), races and laps.
    """
    season = Window.partitionBy(*SEASON_DRIVER)
    met = laps.groupBy(*RACE_KEY, "driver").agg(F.count(F.lit(1)).alias("n"), F.avg("pace").alias("mean"))
    met = met.withColumn("all_n", F.sum("n").over(season)).withColumn("races", F.count(F.lit(1)).over(season))
    met = stored(met.withColumn("all_mean", F.sum(F.col("n") * F.col("mean")).over(season) / F.col("all_n")), "race-drivers")
    links = met.filter("races > 1")
    groups = linked_groups(links, met.groupBy(*RACE_KEY).agg(F.min("driver").alias("group")))
    apart = F.col("n") * (F.col("mean") - F.coalesce("effect", F.lit(0.0)))
    drivers = (
        met.join(race_effects(links), RACE_KEY, "left")
        .join(groups, RACE_KEY)
        .groupBy(*SEASON_DRIVER, "group")
        .agg((F.sum(apart) / F.sum("n")).alias("own"), F.count(F.lit(1)).alias("races"), F.sum("n").alias("laps"))
    )
    centre = drivers.groupBy("year", "group").agg(F.avg("own").alias("centre"))
    return drivers.join(centre, ["year", "group"]).select(
        "year", "driver", F.col("group").alias("linked_group"), (F.col("own") - F.col("centre")).alias("effect"), "races", "laps"
    )
