"""Neutral-flag stop costs against a direct pandas computation on hand-built laps."""

import numpy as np
import pandas as pd

from lapwise.operators import pitloss

SCHEMA = (
    "year int, gp string, driver string, lap_number int, lap_time_seconds double, "
    "pit_in_time double, pit_out_time double, track_status string"
)
COLS = ["year", "gp", "driver", "lap_number", "lap_time_seconds", "pit_in_time", "pit_out_time", "track_status"]


def build_laps():
    rows = []
    # Race A: five drivers, eight laps; laps 5 and 6 are run under a non-green flag.
    status = {5: "4", 6: "4"}
    for i, drv in enumerate(["D1", "D2", "D3", "D4", "D5"]):
        for lap in range(1, 9):
            t = 90.0 + i * 0.5 + (30.0 if lap in status else 0.0)
            rows.append([2024, "A", drv, lap, t, None, None, status.get(lap, "1")])
    by_key = {(r[2], r[3]): r for r in rows}
    # D1 stops under green (in-lap 2, out-lap 3), D2 under the flag (in 5, out 6).
    for drv, lap, extra_in, extra_out in [("D1", 2, 12.0, 9.0), ("D2", 5, 6.0, 4.0), ("D3", 3, 13.0, 10.0)]:
        by_key[(drv, lap)][4] += extra_in
        by_key[(drv, lap)][5] = 1.0
        by_key[(drv, lap + 1)][4] += extra_out
        by_key[(drv, lap + 1)][6] = 2.0
    # D4 pits on lap 7 but its out-lap carries no time: the stop is never paired.
    by_key[("D4", 7)][5] = 1.0
    by_key[("D4", 8)][6] = 2.0
    by_key[("D4", 8)][4] = None
    # Race B: only a neutral stop, so it has no green cost and no gain.
    # Race C: the same, but too few others ran those laps for a field pace: no row.
    for gp, others in [("B", ["D2", "D3", "D4"]), ("C", ["D2", "D3"])]:
        rows.append([2024, gp, "D1", 1, 100.0, None, None, "1"])
        rows.append([2024, gp, "D1", 2, 120.0, 1.0, None, "4"])
        rows.append([2024, gp, "D1", 3, 118.0, None, 2.0, "4"])
        for drv in others:
            for lap, st in [(1, "1"), (2, "4"), (3, "4")]:
                rows.append([2024, gp, drv, lap, 100.0 + (15.0 if st == "4" else 0.0), None, None, st])
    return rows


def brute_force(pdf: pd.DataFrame) -> pd.DataFrame:
    timed = pdf[pdf["lap_time_seconds"].notna()]
    racing = timed[timed["pit_in_time"].isna() & timed["pit_out_time"].isna()]
    field = racing.groupby(["year", "gp", "lap_number"])["lap_time_seconds"].agg(["median", "count"])
    field = field[field["count"] >= pitloss.MIN_FIELD_LAPS]["median"].to_dict()
    out = []
    for (year, gp), race in timed.groupby(["year", "gp"]):
        costs = {True: [], False: []}
        for drv, d in race.groupby("driver"):
            d = d.set_index("lap_number")
            for lap in d.index[d["pit_in_time"].notna()]:
                nxt = lap + 1
                if nxt not in d.index or pd.isna(d.loc[nxt, "pit_out_time"]):
                    continue
                if (year, gp, lap) not in field or (year, gp, nxt) not in field:
                    continue
                neutral = not (d.loc[lap, "track_status"] == "1" and d.loc[nxt, "track_status"] == "1")
                cost = (d.loc[lap, "lap_time_seconds"] - field[(year, gp, lap)]) + (
                    d.loc[nxt, "lap_time_seconds"] - field[(year, gp, nxt)]
                )
                costs[neutral].append(cost)
        if costs[True]:
            g = float(np.median(costs[False])) if costs[False] else None
            n = float(np.median(costs[True]))
            out.append((year, gp, len(costs[False]), g, len(costs[True]), n, None if g is None else g - n))
    return pd.DataFrame(out, columns=["year", "gp", "green_stops", "green_cost", "neutral_stops", "neutral_cost", "gain"])


def test_neutral_stop_gain_on_built_laps(spark):
    rows = build_laps()
    laps = spark.createDataFrame([tuple(r) for r in rows], SCHEMA)
    usable = laps.filter(laps.lap_time_seconds.isNotNull())
    got = (
        pitloss.neutral_stop_gain(pitloss.paired_stops(usable), pitloss.field_pace(usable))
        .orderBy("year", "gp")
        .toPandas()
    )
    want = brute_force(pd.DataFrame(rows, columns=COLS))
    assert list(got["gp"]) == list(want["gp"]) == ["A", "B"]
    assert list(got["green_stops"]) == list(want["green_stops"]) == [2, 0]
    assert list(got["neutral_stops"]) == list(want["neutral_stops"]) == [1, 1]
    np.testing.assert_allclose(
        got[["green_cost", "neutral_cost", "gain"]].to_numpy(dtype=float),
        want[["green_cost", "neutral_cost", "gain"]].to_numpy(dtype=float),
        atol=1e-9,
    )
    assert got.loc[1, "green_cost"] is None or np.isnan(got.loc[1, "green_cost"])
    # The flagged stop in race A loses far less to the field than the green ones.
    assert got.loc[0, "gain"] > 10.0


def kind_of(codes: str) -> str:
    """The strongest neutralisation named by the digits of a lap's status codes."""
    for digits, kind in [("5", "red_flag"), ("4", "safety_car"), ("67", "virtual_safety_car"), ("2", "yellow")]:
        if any(d in codes for d in digits):
            return kind
    return "unknown"


def test_stop_gain_by_flag_kind(spark):
    rows = []
    # One race, six drivers, twelve laps; a stop every other lap pair under a different flag.
    flags = {3: "4", 4: "4", 6: "671", 7: "1", 9: "2", 10: None}
    for i, drv in enumerate(["D1", "D2", "D3", "D4", "D5", "D6"]):
        for lap in range(1, 13):
            rows.append([2024, "A", drv, lap, 90.0 + i * 0.25 + (20.0 if flags.get(lap, "1") != "1" else 0.0),
                         None, None, flags.get(lap, "1")])
    by_key = {(r[2], r[3]): r for r in rows}
    # D1: green stop (1-2). D2: safety car (3-4). D3: VSC in-lap, green out-lap (6-7).
    # D4: yellow in-lap, null-status out-lap (9-10). D5: green stop (11-12).
    for drv, lap in [("D1", 1), ("D2", 3), ("D3", 6), ("D4", 9), ("D5", 11)]:
        by_key[(drv, lap)][4] += 11.0
        by_key[(drv, lap)][5] = 1.0
        by_key[(drv, lap + 1)][4] += 9.0
        by_key[(drv, lap + 1)][6] = 2.0
    laps = spark.createDataFrame([tuple(r) for r in rows], SCHEMA)
    got = pitloss.stop_gain_by_flag(pitloss.paired_stops(laps), pitloss.field_pace(laps)).toPandas()
    got = got.set_index("kind")

    # Brute force: field median per lap over racing laps, then each stop's cost.
    pdf = pd.DataFrame(rows, columns=COLS)
    racing = pdf[pdf["pit_in_time"].isna() & pdf["pit_out_time"].isna()]
    field = racing.groupby("lap_number")["lap_time_seconds"].median().to_dict()
    t = pdf.set_index(["driver", "lap_number"])
    stops = {}
    for drv, lap in [("D1", 1), ("D2", 3), ("D3", 6), ("D4", 9), ("D5", 11)]:
        s_in, s_out = t.loc[(drv, lap), "track_status"], t.loc[(drv, lap + 1), "track_status"]
        cost = (t.loc[(drv, lap), "lap_time_seconds"] - field[lap]) + (
            t.loc[(drv, lap + 1), "lap_time_seconds"] - field[lap + 1]
        )
        kind = "green" if s_in == "1" and s_out == "1" else kind_of("".join(c for c in (s_in, s_out) if c))
        stops.setdefault(kind, []).append(cost)
    green = float(np.median(stops.pop("green")))
    assert sorted(got.index) == sorted(stops) == ["safety_car", "virtual_safety_car", "yellow"]
    for kind, costs in stops.items():
        assert got.loc[kind, "stops"] == len(costs)
        assert got.loc[kind, "green_stops"] == 2
        assert abs(got.loc[kind, "cost"] - float(np.median(costs))) < 1e-9
        assert abs(got.loc[kind, "gain"] - (green - float(np.median(costs)))) < 1e-9
