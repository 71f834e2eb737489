"""Cutting a driver's race into phases of steady pace."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.expressions import DRY_COMPOUNDS
from lapwise.sources.schema import DRIVER_KEY, RACE_KEY

# The cuts are found in executor Python workers; this module's code goes there with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_PHASE = 5
#: Cost of a further phase, in variances of a lap times the logarithm of the number of laps.
PENALTY = 3.0
#: Least spread of a lap that is assumed, in seconds.
MIN_SPREAD = 0.15
#: Laps of drivers that are cut together; a bound on memory, results do not depend on it.
TOGETHER = 1 << 16


def lap_pace(dry: DataFrame, progress: DataFrame) -> DataFrame:
    """Dry laps with `pace`: the lap time without the race's fuel and tyre wear terms.

    `progress` is the race progress fit; terms it lacks count as zero.
    """
    terms = progress.groupBy(*RACE_KEY).agg(*[F.max(F.when(F.col("term") == t, F.col("estimate"))).alias(f"_{t}") for t in ("fuel", *DRY_COMPOUNDS)])
    slope = F.coalesce(*[F.when(F.col("compound") == c, F.col(f"_{c}")) for c in DRY_COMPOUNDS], F.lit(0.0))
    pace = F.col("lap_time_seconds") - F.coalesce("_fuel", F.lit(0.0)) * F.col("lap_number") - slope * F.col("tyre_life")
    return dry.join(terms, RACE_KEY, "left").select(*dry.columns, pace.alias("pace"))


def steady_phases(pace: np.ndarray, min_phase: int = MIN_PHASE) -> list[int]:
    """Where each phase of a single series begins."""
    return np.flatnonzero(phase_begins(pace[None, :], min_phase)).tolist()


def phase_begins(pace: np.ndarray, min_phase: int = MIN_PHASE) -> np.ndarray:
    """Where phases begin, as marks beside the laps of `pace`: one row for each of some series of
    equal length.

    Of all ways to cut a series, the one with the least squared deviations from the phases' means
    and penalties for their number; on ties, that with fewest phases, then that with earliest cuts.
    The best cuts of every end of the series are found first, so all ways count.
    """
    (count, n), steps = pace.shape, np.diff(pace)
    spread = np.maximum(1.4826 * np.median(np.abs(steps - np.median(steps, axis=1, keepdims=True)), axis=1) / np.sqrt(2), MIN_SPREAD)
    penalty = (PENALTY * spread**2 * np.log(n))[:, None]
    centred = pace - pace.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(np.cumsum(values, axis=1), ((0, 0), (1, 0))) for values in (centred, centred**2))
    best, phases, following = np.full((count, n + 1), np.inf), np.zeros((count, n + 1), int), np.full((count, n + 1), n)
    best[:, n] = 0
    for start in range(n - min_phase, -1, -1):
        ends = slice(start + min_phase, n + 1)
        laps = np.arange(min_phase, n + 1 - start)
        costs = squares[:, ends] - squares[:, start, None] - (sums[:, ends] - sums[:, start, None]) ** 2 / laps + penalty + best[:, ends]
        least = costs.min(axis=1)
        tied = np.where(costs <= least[:, None] + 1e-9, phases[:, ends], n)
        following[:, start] = start + min_phase + np.argmin(tied, axis=1)
        best[:, start], phases[:, start] = least, tied.min(axis=1) + 1
    begins, at, each = np.zeros((count, n + 1), bool), np.zeros(count, int), np.arange(count)
    while (at < n).any():
        begins[each, at] = True
        at = following[each, at]
    return begins[:, :n]


def _phase_rows(drivers: pd.DataFrame, min_phase: int) -> pd.DataFrame:
    """The phases of drivers with equally many laps."""
    numbers, pace = np.stack(drivers["numbers"]), np.stack(drivers["paces"])
    who, begin = np.nonzero(phase_begins(pace, min_phase))
    first = begin == 0
    end = np.where(np.append(first[1:], True), pace.shape[1], np.append(begin[1:], 0))
    means = np.add.reduceat(pace.ravel(), who * pace.shape[1] + begin) / (end - begin)
    rows = drivers[DRIVER_KEY].iloc[who].reset_index(drop=True)
    places = np.arange(len(who))
    return rows.assign(
        phase=places - np.maximum.accumulate(np.where(first, places, 0)) + 1, start_lap=numbers[who, begin], end_lap=numbers[who, end - 1], laps=end - begin,
        change=pd.Series(means).diff().mask(first),
    )


def race_phases(laps: DataFrame, min_phase: int = MIN_PHASE) -> DataFrame:
    """Phases of steady pace of every driver with at least `min_phase` laps in a race.

    `laps` has a `pace` for each lap. Columns: phase (from 1), start_lap, end_lap, laps and
    change, the phase's mean pace against that of the phase before. A driver's race is one row
    of at most a few hundred laps here, so races of any size are spread evenly.
    """
    series = laps.groupBy(*DRIVER_KEY).agg(F.sort_array(F.collect_list(F.struct("lap_number", "pace"))).alias("series"))
    columns = series.filter(F.size("series") >= min_phase).select(*DRIVER_KEY, F.col("series.lap_number").alias("numbers"), F.col("series.pace").alias("paces"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n, drivers in batch.groupby(batch["numbers"].str.len()):
                step = max(TOGETHER // int(n), 1)
                for at in range(0, len(drivers), step):
                    yield _phase_rows(drivers.iloc[at : at + step], min_phase)

    return columns.mapInPandas(cut, "year int, gp string, driver string, phase int, start_lap int, end_lap int, laps long, change double")
