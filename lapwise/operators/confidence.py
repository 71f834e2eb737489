"""How sure the choice between one and two stops is, given the noise in what it rests on.

Two things are uncertain: the pit loss, a median of a race's priced stops, and the wear slopes
of the fit. The choice is repeated for many draws of both. Only the middle of a race's losses is
needed to draw its median again, so a race with very many stops still fits into one row.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.operators.ordering import ranked
from lapwise.operators.planning import MIN_STINT, triangle
from lapwise.sources.schema import RACE_KEY

# The draws run in executor Python workers; this module's code goes there with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Draws of the pit loss and of the wear slopes for each race.
DRAWS = 4000
#: Standard deviations of a median's rank within which losses are kept for drawing it again.
SPREAD = 6


def middle_losses(losses: DataFrame) -> DataFrame:
    """Per race: `priced_stops`, and the losses that a median of so many draws can fall on, in
    order, as `middle`, each with the number of losses up to it as `place`.

    Ranks come from counts by range, so no task sorts a whole race.
    """
    spread = F.ceil(SPREAD * F.sqrt("priced_stops") / 2) + 2
    half = F.col("priced_stops") / 2
    values = (
        ranked(losses.select(*RACE_KEY, "loss"), RACE_KEY, "loss", "first", "priced_stops")
        .groupBy(*RACE_KEY, "priced_stops", "loss", "first")
        .agg(F.count(F.lit(1)).alias("same"))
        .withColumn("place", F.col("first") - 1 + F.col("same"))
        .filter((F.col("first") <= half + spread) & (F.col("place") >= half - spread))
    )
    return values.groupBy(*RACE_KEY, "priced_stops").agg(F.sort_array(F.collect_list(F.struct("place", "loss"))).alias("middle"))


def resampled_medians(losses: np.ndarray, places: np.ndarray, n: int, rng: np.random.Generator, draws: int) -> np.ndarray:
    """Interpolated medians of `n` losses drawn with replacement from a race's `n` losses.

    The middle places of n uniform numbers follow beta distributions, so they are drawn
    directly instead of all n.
    """
    first, second = (n + 1) // 2, n // 2 + 1
    low = rng.beta(first, n - first + 1, draws)
    high = low if second == first else low + (1 - low) * rng.beta(1, n - first, draws)
    at = lambda share: losses[np.minimum(np.searchsorted(places, np.floor(share * n), side="right"), len(losses) - 1)]
    return (at(low) + at(high)) / 2


def _least_wear_on(tyres: tuple[int, ...], n_laps: int, slopes: np.ndarray, min_stint: int) -> np.ndarray:
    """Least wear of `n_laps` laps with one stint on each of `tyres`, for each row of slopes.

    Each further lap of a stint costs its slope times its number. If all slopes are positive,
    laps are best given out from the cheapest one on: all that cost no more than some limit,
    which follows from the number of laps, and then those few that are left. If one is not, no
    stint but one is longer than it must be.
    """
    own = slopes[:, tyres].T
    ends = np.min([own[i] * triangle(n_laps - (len(tyres) - 1) * min_stint) + (own.sum(axis=0) - own[i]) * triangle(min_stint) for i in range(len(tyres))], axis=0)
    rising = np.flatnonzero((own > 1e-12).all(axis=0))
    if not len(rising):
        return ends
    own = own[:, rising]
    by_slope = np.sort(own, axis=0)
    # Stints on the steepest tyres may be as short as allowed, which lowers the limit for the rest.
    limit = np.min([(n_laps - short * min_stint) / (1 / by_slope[: len(tyres) - short]).sum(axis=0) for short in range(len(tyres))], axis=0)
    lengths = np.maximum(np.floor(limit / own), min_stint)
    for _ in tyres:
        left = lengths.sum(axis=0) < n_laps
        cheapest = np.argmin(own * (lengths + 1), axis=0)
        lengths[cheapest, np.arange(len(rising))] += left
    ends[rising] = (own * lengths * (lengths + 1) / 2).sum(axis=0)
    return ends


def least_wear(n_laps: int, slopes: np.ndarray, min_stint: int = MIN_STINT) -> tuple[np.ndarray, np.ndarray]:
    """Wear of the best one-stop and the best two-stop plan, for each row of slopes by compound."""
    tyres = range(slopes.shape[1])

    def least(plans: list[tuple[int, ...]], stints: int) -> np.ndarray:
        fits = plans if n_laps >= stints * min_stint else []
        return np.min([np.full(len(slopes), np.inf), *[_least_wear_on(plan, n_laps, slopes, min_stint) for plan in fits]], axis=0)

    # The order of stints does not matter.
    return least(list(combinations(tyres, 2)), 2), least([(a, a, b) for a, b in permutations(tyres, 2)] + list(combinations(tyres, 3)), 3)


def chance_of_one_stop(row: dict, draws: int = DRAWS) -> float:
    """The probability that one stop costs at most as much as two; the same in every run."""
    rng = np.random.default_rng(zlib.crc32(f"{row['year']} {row['gp']}".encode()))
    mean = np.array(row["slopes"], float)
    spread = np.nan_to_num(np.array([list(line) for line in row["covariance"]], float)).reshape(len(mean), len(mean))
    values, vectors = np.linalg.eigh((spread + spread.T) / 2)
    slopes = mean + rng.standard_normal((draws, len(mean))) * np.sqrt(np.maximum(values, 0)) @ vectors.T
    one, two = least_wear(int(row["n_laps"]), slopes)
    places, losses = np.array([(m["place"], m["loss"]) for m in row["middle"]], float).T
    medians = np.sort(resampled_medians(losses, places, int(row["priced_stops"]), rng, draws))
    # One stop is at least as good where the pit loss is no less than what a second stop saves.
    return float(1 - np.searchsorted(medians, one - two - 1e-9).mean() / draws)


def strategy_confidence(break_even: DataFrame, setup: DataFrame, covariances: DataFrame, losses: DataFrame) -> DataFrame:
    """Per race with a one- and a two-stop plan: how likely one stop is the better choice.

    `covariances` has (year, gp, compound, covariance): the covariances of a compound's wear
    slope with those of SOFT, MEDIUM and HARD, or null where the fit leaves no error.
    """
    of_race = F.map_from_entries(F.collect_list(F.struct("compound", F.coalesce("covariance", F.array_repeat(F.lit(0.0), 3)))))
    by_compound = covariances.groupBy(*RACE_KEY).agg(of_race.alias("by_compound"))
    order = F.create_map(F.lit("SOFT"), F.lit(1), F.lit("MEDIUM"), F.lit(2), F.lit("HARD"), F.lit(3))
    lines = F.transform("race_compounds", lambda a: F.transform("race_compounds", lambda b: F.element_at(F.col("by_compound")[a], order[b])))
    races = (
        break_even.select(*RACE_KEY, "preferred", "margin")
        .join(setup, RACE_KEY)
        .join(by_compound, RACE_KEY)
        .join(middle_losses(losses), RACE_KEY)
        .select(
            *RACE_KEY, "preferred", "margin", "priced_stops", "n_laps", "middle", lines.alias("covariance"),
            F.transform("race_compounds", lambda c: F.element_at("degs", order[c])).alias("slopes"),
        )
    )

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["p_one_stop"] = [chance_of_one_stop(row) for row in batch.to_dict("records")]
            yield batch[[*RACE_KEY, "preferred", "margin", "priced_stops", "p_one_stop"]]

    spread = races.repartition(races.sparkSession.sparkContext.defaultParallelism, *RACE_KEY)
    return spread.mapInPandas(judge, "year int, gp string, preferred int, margin double, priced_stops long, p_one_stop double")
