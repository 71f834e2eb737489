"""Search for the cheapest stop plan of a race, from its start or from any lap.

What a plan may still do depends only on the laps covered and the compounds used so far. So one
table per race, worked backwards from the finish, holds the best continuation of every such
state: a race of N laps needs about N * N steps, whatever the number of stops. Races are spread
over Spark's tasks as one row each.

Costs are whole numbers of a tiny unit, so plans that cost the same in exact arithmetic, for
example with two stints swapped, tie exactly. Ties go to fewer stops, then to the smallest list
of stop laps, then to compounds in SOFT, MEDIUM, HARD order.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.functions.expressions import DRY_COMPOUNDS, compound_rank
from lapwise.sources.schema import RACE_KEY

# The search runs in executor Python workers; its code goes there with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_STINT = 8
PLAN_SCHEMA = "stops array<int>, compounds array<string>, lengths array<int>"
CALL_KEY = ["lap_number", "used", "tyre", "age"]

# Cost of a state that no plan leads on from; wear may fall with age, so anything near it counts.
_NEVER, _POSSIBLE = np.int64(1 << 61), np.int64(1 << 60)
_LAST = np.iinfo(np.int64).max

# A stint's tyre and the compounds used by its end (as bits), and for each set of compounds used
# before and each tyre the place of that pair.
_HELD, _TYRE = np.array([(held, tyre) for held in range(1, 8) for tyre in range(3) if held >> tyre & 1]).T
_PAIR = np.array([[np.flatnonzero((_HELD == used | 1 << tyre) & (_TYRE == tyre))[0] for tyre in range(3)] for used in range(8)])

#: Races times laps that are searched together; a bound on memory, results do not depend on it.
TOGETHER = 1 << 15


def triangle(n):
    return n * (n + 1) // 2


class RaceCosts:
    """Stint and stop costs of one race in whole units, for stints of up to `longest` laps."""

    def __init__(self, n_laps: int, compounds: list[str], degs: list[float], bases: list[float], pit: float, longest: int | None = None) -> None:
        longest = longest or n_laps
        self.n_laps, self.tyres = n_laps, [DRY_COMPOUNDS.index(c) for c in compounds]
        most = abs(pit) * (n_laps + 1) + sum(abs(d) * triangle(longest) + abs(b) * longest for d, b in zip(degs, bases, strict=True))
        self.unit = 2.0 ** (int(np.log2(most + 1)) + 1 - 59)
        self.pit = np.int64(round(pit / self.unit))
        self.degs = [np.int64(round(d / self.unit)) for d in degs]
        self.bases = [np.int64(round(b / self.unit)) for b in bases]


class PlanTable:
    """The best way to finish from each lap, on fresh tyres, by compounds used before (as bits).

    It holds several races of the same length; the first index is the race.
    """

    def __init__(self, races: int, n_laps: int) -> None:
        shape = (races, 8, n_laps + 1)
        self.cost = np.full(shape, _NEVER)
        self.stops, self.length, self.tyre = (np.zeros(shape, np.int64) for _ in range(3))
        # Places of a state's stop laps, and of its compounds, among the states of its lap.
        self.places = np.zeros(shape, np.int64)


def plan_table(races: list[RaceCosts], min_stint: int, following: PlanTable | None = None, may_end: bool = True, may_stop: bool = True, next_tyre_first: bool = False) -> PlanTable:
    """Fill a table backwards from the finish, for races of the same length.

    By default a plan may stop any number of times. With `following`, the table of plans with
    one stop less, each plan makes exactly one more stop. `next_tyre_first` breaks ties of equal
    cost and stops by the compound put on next instead of by the whole plan.
    """
    n = races[0].n_laps
    table, laps = PlanTable(len(races), n), np.arange(n + 1)
    after = following or table
    degs, bases = (np.array([getattr(race, name) for race in races])[:, _TYRE, None] for name in ("degs", "bases"))
    pit = np.array([race.pit for race in races])[:, None, None]
    missing = np.array([[tyre not in race.tyres for tyre in _TYRE] for race in races])
    stints = degs * triangle(laps) + bases * laps
    # What decides between ways of equal cost, folded into one number: stops, next stop lap,
    # places of the further stop laps, tyre, places of the further tyres.
    stops_unit, lap_unit, tyre_unit = (4 * 64 * (n + 1), 64, 64 * (n + 1)) if next_tyre_first else (256 * (n + 1), 256, 8)
    place_unit = 8 if next_tyre_first else 32
    onward = np.full(after.cost.shape, _LAST)

    def fold(lap: slice) -> None:
        places = after.places[:, :, lap]
        onward[:, :, lap] = (after.stops[:, :, lap] + 1) * stops_unit + laps[lap] * lap_unit + places // 8 * place_unit + places % 8

    if following:
        fold(slice(None))
    tyres = (_TYRE * tyre_unit)[None, :]
    may_finish = may_end & ((_HELD & (_HELD - 1)) > 0)
    for lap in range(n - min_stint, -1, -1):
        cost = np.where(may_finish, stints[:, :, n - lap], _NEVER)
        key = np.broadcast_to(n * lap_unit + tyres, cost.shape)
        first, last = lap + min_stint, n - min_stint
        if may_stop and first <= last:
            costs = stints[:, :, min_stint : last - lap + 1] + pit + after.cost[:, _HELD, first : last + 1]
            least = costs.min(axis=2)
            keys = np.where(costs == least[:, :, None], onward[:, _HELD, first : last + 1], _LAST // 2).min(axis=2) + tyres
            key = np.where((least < cost) | (least == cost) & (keys < key), keys, key)
            cost = np.minimum(least, cost)
        cost = np.where(missing, _NEVER, cost)[:, _PAIR]
        best = cost.min(axis=2)
        key = np.where(cost == best[:, :, None], key[:, _PAIR], _LAST).min(axis=2)
        possible = best <= _POSSIBLE
        stops, rest = key // stops_unit, key % stops_unit
        stop = rest % tyre_unit // lap_unit if next_tyre_first else rest // lap_unit
        tyre = rest // tyre_unit if next_tyre_first else rest % 32 // tyre_unit
        further, further_tyres = key // place_unit % 8, key % 8
        table.cost[:, :, lap] = np.where(possible, best, _NEVER)
        for column, values in ((table.stops, stops), (table.length, stop - lap), (table.tyre, tyre)):
            column[:, :, lap] = np.where(possible, values, 0)
        by_stops = np.where(possible, (stops * (n + 1) + stop) * 8 + further, 0)
        by_tyres = np.where(possible, tyre * 8 + further_tyres, 0)
        place = lambda values: (values[:, :, None] > values[:, None, :]).sum(axis=2)
        table.places[:, :, lap] = place(by_stops) * 8 + place(by_tyres)
        if not following:
            fold(slice(lap, lap + 1))
    return table


def follow(tables: list[PlanTable], at: int, n_laps: int) -> tuple[list[int], list[int]]:
    """Stint lengths and tyres of the plan from the start of race `at`; `tables` are used up one
    by one, the last one as often as needed."""
    lap, used, lengths, tyres, step = 0, 0, [], [], 0
    while lap < n_laps:
        table = tables[min(step, len(tables) - 1)]
        lengths.append(int(table.length[at, used, lap]))
        tyres.append(int(table.tyre[at, used, lap]))
        lap, used, step = lap + lengths[-1], used | 1 << tyres[-1], step + 1
    return lengths, tyres


def _plan_columns(lengths: list[int], tyres: list[int]) -> tuple[list[int], list[str], list[int]]:
    return np.cumsum(lengths)[:-1].tolist(), [DRY_COMPOUNDS[t] for t in tyres], lengths


def _wear_cost(row: dict, lengths: list[int], tyres: list[int]) -> float:
    """Added up compound by compound, so that plans with equal stints cost the same to the bit."""
    cost = 0.0
    for tyre in range(3):
        own = [length for length, t in zip(lengths, tyres, strict=True) if t == tyre]
        cost += row["bases"][tyre] * float(sum(own)) + row["degs"][tyre] * float(sum(map(triangle, own)))
    return cost


def _by_length(rows: DataFrame, solve: Callable[[list[dict]], Iterator[tuple] | pd.DataFrame], columns: str) -> DataFrame:
    """`solve` applied to a few small rows at a time, of races of the same length, in all tasks."""
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in RACE_KEY] + [columns])
    names = [part.split()[0].strip("`") for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for n_laps, races in batch.groupby("n_laps"):
                races, step = races.to_dict("records"), max(TOGETHER // int(n_laps + 1), 1)
                for at in range(0, len(races), step):
                    yield pd.DataFrame(solve(races[at : at + step]), columns=names)

    # A partition count keeps adaptive execution from joining rows that are small only in bytes.
    spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *RACE_KEY)
    return spread.mapInPandas(run, schema)


def _costs(row: dict, pit: float) -> RaceCosts:
    return RaceCosts(int(row["n_laps"]), list(row["race_compounds"]), list(row["degs"]), list(row["bases"]), pit)


def _race(row: dict) -> tuple:
    return tuple(row[k] for k in RACE_KEY)


def plans_by_stops(setup: DataFrame, min_stint: int = MIN_STINT) -> DataFrame:
    """The cheapest plan of each race for each stop count in its array `counts`.

    Stops cost nothing here: plans with equally many stops do not differ in that. Stop counts
    that do not fit into the race, and races without two compounds, have no row.
    """

    def solve(rows: list[dict]) -> Iterator[tuple]:
        wanted = [{int(n) for n in row["counts"] if 0 < n < row["n_laps"] // min_stint} for row in rows]
        races, tables = [_costs(row, 0.0) for row in rows], []
        for n in range(max(map(max, filter(None, wanted)), default=-1) + 1):
            tables.insert(0, plan_table(races, min_stint, *tables[:1], may_end=n == 0, may_stop=n > 0))
            for at, row in enumerate(rows):
                if n in wanted[at] and tables[0].cost[at, 0, 0] < _POSSIBLE:
                    lengths, tyres = follow(tables, at, races[at].n_laps)
                    yield (*_race(row), n, *_plan_columns(lengths, tyres), _wear_cost(row, lengths, tyres))

    return _by_length(setup, solve, f"n_stops int, {PLAN_SCHEMA}, stint_cost double")


def cheapest_plans(priced: DataFrame, min_stint: int = MIN_STINT) -> DataFrame:
    """The cheapest plan of each race over any number of stops, at its `pit` loss.

    Races without a pit loss, without two compounds or too short for two stints have no row.
    """

    def solve(rows: list[dict]) -> Iterator[tuple]:
        if rows[0]["n_laps"] < 2 * min_stint:
            return
        table = plan_table([_costs(row, row["pit"]) for row in rows], min_stint)
        for at, row in enumerate(rows):
            if table.cost[at, 0, 0] < _POSSIBLE:
                lengths, tyres = follow([table], at, int(row["n_laps"]))
                yield (*_race(row), *_plan_columns(lengths, tyres), (len(lengths) - 1) * row["pit"] + _wear_cost(row, lengths, tyres))

    return _by_length(priced.filter(F.col("pit").isNotNull()), solve, f"{PLAN_SCHEMA}, cost double")


def _calls_of_race(race: RaceCosts, table: PlanTable, at: int, min_stint: int, lap: np.ndarray, used: np.ndarray, tyre: np.ndarray, age: np.ndarray) -> dict:
    """The columns of the best calls from some states of race `at` of the table."""
    n = race.n_laps
    degs, bases = np.array(race.degs)[tyre], np.array(race.bases)[tyre]
    worn = lambda laps, each=slice(None): degs[each] * (triangle(laps) + age[each] * laps) + bases[each] * laps
    to_end = np.where(used & (used - 1) > 0, worn(n - lap), _NEVER)
    best, order = to_end.copy(), np.full(len(lap), -1)
    # Stop by stop, so that states are compared at once whatever their lap.
    for stop in range(int(lap.min()) + 1, n - min_stint + 1):
        ahead = np.flatnonzero(lap < stop)
        cost = worn(stop - lap[ahead], ahead) + race.pit + table.cost[at, used[ahead], stop]
        key = table.stops[at, used[ahead], stop] * (n + 1) + stop
        better = (cost < best[ahead]) | (cost == best[ahead]) & (key < order[ahead])
        best[ahead[better]], order[ahead[better]] = cost[better], key[better]
    kept = best <= _POSSIBLE
    best, order, used = best[kept], order[kept], used[kept]
    stops, stop = order // (n + 1) + 1, order % (n + 1)
    to_finish = order < 0
    names = np.array(DRY_COMPOUNDS, object)[table.tyre[at, used, stop]]
    return {
        "lap_number": lap[kept], "used": used, "tyre": tyre[kept], "age": age[kept], "stops_left": np.where(to_finish, 0, stops),
        "next_stop": pd.Series(stop, dtype="Int32").mask(to_finish).array,
        "next_compound": np.where(to_finish, None, names), "cost": best.astype(float) * race.unit,
    }


def best_calls(states: DataFrame, priced: DataFrame, min_stint: int = MIN_STINT) -> DataFrame:
    """The cheapest way to finish from each state of a race.

    A state is a lap (`lap_number`), the dry compounds used so far (`used`, as bits), and the
    tyre (0 to 2) and its age. There are only so many of them however many cars a race has.
    States after the last lap but one, or on a tyre that the race has no wear rate for, have no row.
    """
    # One number for each state: laps and ages take 28 bits each.
    packed = F.expr("shiftleft(CAST(lap_number AS BIGINT), 33) + shiftleft(CAST(age AS BIGINT), 5) + used * 4 + tyre")
    tyres = F.transform("race_compounds", compound_rank)
    possible = F.filter("states", lambda s: (F.shiftright(s, 33) < F.col("n_laps")) & F.array_contains(tyres, s.bitwiseAND(3).cast("int")))
    # Equal states meet by lap first, so that no task has to hold the laps of a whole race.
    races = (
        states.repartition(*RACE_KEY, "lap_number")
        .groupBy(*RACE_KEY)
        .agg(F.collect_set(packed).alias("states"))
        .join(priced, RACE_KEY)
        .withColumn("states", possible)
        .filter(F.size("states") > 0)
    )

    def solve(rows: list[dict]) -> pd.DataFrame:
        found, races, split = [], [], []
        for row in rows:
            states = np.asarray(row["states"], np.int64)
            split.append((states >> 33, states >> 2 & 7, states & 3, states >> 5 & (1 << 28) - 1))
            races.append(RaceCosts(int(row["n_laps"]), list(row["race_compounds"]), list(row["degs"]), list(row["bases"]), row["pit"], int(row["n_laps"] + split[-1][3].max() + 1)))
        table = plan_table(races, min_stint, next_tyre_first=True)
        for at, row in enumerate(rows):
            found.append(pd.DataFrame({k: row[k] for k in RACE_KEY} | _calls_of_race(races[at], table, at, min_stint, *split[at])))
        return pd.concat(found)

    columns = "lap_number int, used int, tyre int, age int, stops_left int, next_stop int, next_compound string, cost double"
    return _by_length(races, solve, columns)
