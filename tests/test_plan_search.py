"""The search over any number of stops, and what builds on it, against trying every plan."""

import random

import pytest

from lapwise.operators import planning
from lapwise.plans import jobs

LAP_SCHEMA = "year int, gp string, driver string, lap_number int, compound string, tyre_life int, pit_in_time double, lap_time_seconds double"
PIT_SCHEMA = "year int, gp string, pit double"


def continuations(laps_left, min_stint, tyres):
    """Every way to cover the laps left with stints on fresh tyres."""
    if laps_left == 0:
        yield ()
    for length in range(min_stint, laps_left + 1):
        for rest in continuations(laps_left - length, min_stint, tyres):
            for tyre in tyres:
                yield ((length, tyre), *rest)


def wear(slope, age, laps):
    return sum(slope * (age + i) for i in range(1, laps + 1))


def test_laps_are_cleaned_without_columns_that_no_fit_reads(spark, sf001):
    dry = jobs._strategy_inputs(spark, sf001)[1]
    assert dry.columns == ["year", "gp", "driver", "lap_number", "stint", "compound", "tyre_life", "lap_time_seconds"]


def test_races_searched_together_keep_their_own_plans():
    rng = random.Random(8)
    costs = [planning.RaceCosts(41, ["SOFT", "MEDIUM", "HARD"][: 2 + i % 2], [rng.choice([0.05, 0.1, 0.2]) for _ in range(3)], [0.0] * 3, 5.0 * (i % 4)) for i in range(12)]
    together = planning.plan_table(costs, 8)
    for at, race in enumerate(costs):
        alone = planning.plan_table([race], 8)
        assert together.cost[at, 0, 0] == alone.cost[0, 0, 0]
        assert planning.follow([together], at, 41) == planning.follow([alone], 0, 41)
