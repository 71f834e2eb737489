"""Reference SQL for the jobs, in the DuckDB dialect, over the input tables as views.

Each constant states in plain SQL what one job returns, straight from the input
tables `lap_records`, `race_events` and `strategy_scenarios`. Tests run them on an
embedded DuckDB and compare with the Spark jobs. They are a specification, not an
execution path: the library never runs them.
"""

# Current laps: the latest received version of each lap.
_LAPS = """
laps AS (
  SELECT year, gp, driver, lap_number, stint, compound, tyre_life, lap_time_seconds,
         pit_in_time, pit_out_time, track_status, is_accurate
  FROM lap_records
  QUALIFY row_number() OVER (PARTITION BY year, gp, driver, lap_number ORDER BY received_at DESC) = 1
),
timed AS (SELECT * FROM laps WHERE lap_time_seconds IS NOT NULL)"""

# Cleaning: five filters, then the per-stint robust outlier cut.
_CLEAN = (
    _LAPS
    + """,
onset AS (
  SELECT year, gp, min(lap_number) AS onset FROM laps
  WHERE compound IN ('INTERMEDIATE', 'WET') GROUP BY year, gp
),
flags AS (
  SELECT l.*, o.onset,
         lap_time_seconds IS NOT NULL AS f_timed,
         lap_time_seconds IS NOT NULL AND pit_in_time IS NULL AND pit_out_time IS NULL AS f_not_pit,
         lap_time_seconds IS NOT NULL AND pit_in_time IS NULL AND pit_out_time IS NULL
           AND lap_number > 2 AS f_after,
         lap_time_seconds IS NOT NULL AND pit_in_time IS NULL AND pit_out_time IS NULL
           AND lap_number > 2 AND coalesce(track_status = '1', false) AS f_green,
         lap_time_seconds IS NOT NULL AND pit_in_time IS NULL AND pit_out_time IS NULL
           AND lap_number > 2 AND coalesce(track_status = '1', false)
           AND (o.onset IS NULL OR lap_number < o.onset - 1) AS f_dry
  FROM laps l LEFT JOIN onset o USING (year, gp)
),
pre AS (SELECT * FROM flags WHERE f_dry AND stint IS NOT NULL AND tyre_life IS NOT NULL),
fit AS (
  SELECT *, count(*) OVER s AS n,
         regr_slope(lap_time_seconds, tyre_life) OVER s AS sl,
         regr_intercept(lap_time_seconds, tyre_life) OVER s AS ic,
         var_pop(tyre_life) OVER s AS vx,
         avg(lap_time_seconds) OVER s AS mu,
         quantile_cont(lap_time_seconds, 0.5) OVER s AS med
  FROM pre WINDOW s AS (PARTITION BY year, gp, driver, stint)
),
res AS (
  SELECT *, lap_time_seconds - CASE WHEN n >= 5 THEN
           (CASE WHEN vx = 0 THEN mu ELSE ic + sl * tyre_life END) ELSE med END AS residual
  FROM fit
),
cen AS (
  SELECT *, quantile_cont(residual, 0.5) OVER (PARTITION BY year, gp, driver, stint) AS c FROM res
),
mad AS (
  SELECT *, quantile_cont(abs(residual - c), 0.5) OVER (PARTITION BY year, gp, driver, stint) AS mad
  FROM cen
),
scored AS (
  SELECT *, greatest(1.4826 * mad, 0.15) AS scale, greatest(3 * greatest(1.4826 * mad, 0.15), 0.5) AS threshold
  FROM mad
),
clean AS (
  SELECT year, gp, driver, lap_number, stint, compound, tyre_life, lap_time_seconds,
         pit_in_time, pit_out_time, track_status, is_accurate
  FROM scored WHERE abs(residual) <= threshold
),
laps_tbl AS (
  SELECT gp, year, driver, lap_number AS lap, stint, compound, tyre_life, lap_time_seconds AS lap_time
  FROM clean
),
stints AS (
  SELECT year, gp, driver, stint, compound, count(*) AS laps_run,
         min(lap_number) AS start_lap, max(lap_number) AS end_lap,
         min(tyre_life) AS start_age, max(tyre_life) AS end_age,
         quantile_cont(lap_time_seconds, 0.5) AS median_time, min(lap_time_seconds) AS best_time
  FROM clean WHERE compound IS NOT NULL GROUP BY year, gp, driver, stint, compound
),
t_onset AS (
  SELECT year, gp, min(lap_number) AS onset FROM timed
  WHERE compound IN ('INTERMEDIATE', 'WET') GROUP BY year, gp
),
pit_stops AS (
  SELECT i.year, i.gp, i.driver, i.lap_number AS lap, i.lap_time_seconds AS in_lap_time,
         o.lap_number AS out_lap, o.lap_time_seconds AS out_lap_time,
         CASE WHEN coalesce(i.track_status = '1', false) AND coalesce(o.track_status = '1', false)
                   AND (t.onset IS NULL OR i.lap_number < t.onset) THEN 1 ELSE 0 END AS clean_for_pace
  FROM timed i
  JOIN timed o ON o.year = i.year AND o.gp = i.gp AND o.driver = i.driver
              AND o.lap_number = i.lap_number + 1 AND o.pit_out_time IS NOT NULL
  LEFT JOIN t_onset t ON t.year = i.year AND t.gp = i.gp
  WHERE i.pit_in_time IS NOT NULL
)"""
)

CLEAN_LAPS_SQL = "WITH" + _CLEAN + "\nSELECT * FROM clean"

WET_ONSET_SQL = "WITH" + _CLEAN + "\nSELECT year, gp, onset FROM onset"

STINT_OUTLIER_SCORES_SQL = (
    "WITH"
    + _CLEAN
    + """
SELECT year, gp, driver, lap_number, stint, n, residual, scale, threshold,
       abs(residual) <= threshold AS kept
FROM scored"""
)

CLEANING_FUNNEL_SQL = (
    "WITH"
    + _CLEAN
    + """,
c AS (
  SELECT count(*) AS c0, count_if(f_timed) AS c1, count_if(f_not_pit) AS c2, count_if(f_after) AS c3,
         count_if(f_green) AS c4, count_if(f_dry) AS c5, (SELECT count(*) FROM clean) AS c6
  FROM flags
),
steps AS (
  SELECT 1 AS step_order, 'start' AS step, c0 AS rows, 0 AS removed, c0 FROM c UNION ALL
  SELECT 2, 'timed', c1, c0 - c1, c0 FROM c UNION ALL
  SELECT 3, 'not_pit', c2, c1 - c2, c0 FROM c UNION ALL
  SELECT 4, 'after_lap_2', c3, c2 - c3, c0 FROM c UNION ALL
  SELECT 5, 'green', c4, c3 - c4, c0 FROM c UNION ALL
  SELECT 6, 'before_rain', c5, c4 - c5, c0 FROM c UNION ALL
  SELECT 7, 'inliers', c6, c5 - c6, c0 FROM c
)
SELECT step_order, step, rows, removed, 100.0 * (c0 - rows) / c0 AS pct_removed FROM steps"""
)

WET_CUT_REPORT_SQL = (
    "WITH"
    + _CLEAN
    + """
SELECT o.year, o.gp, o.onset, o.onset - 1 AS cut_from,
       (SELECT count(*) FROM flags f WHERE f.year = o.year AND f.gp = o.gp AND f.f_green
          AND f.lap_number >= o.onset - 1) AS dropped
FROM onset o"""
)

LAPS_TABLE_SQL = "WITH" + _CLEAN + "\nSELECT * FROM laps_tbl"

STINTS_TABLE_SQL = "WITH" + _CLEAN + "\nSELECT * FROM stints"

PIT_STOPS_TABLE_SQL = "WITH" + _CLEAN + "\nSELECT * FROM pit_stops"

SUPPORTED_COMPOUNDS_SQL = (
    "WITH"
    + _CLEAN
    + """
SELECT year, gp, compound, count(*) AS n_stints, sum(laps_run) AS n_laps,
       round(avg(median_time), 2) AS avg_median_lap_time
FROM stints GROUP BY year, gp, compound HAVING count(*) >= 5"""
)

DRIVER_STRATEGY_SUMMARY_SQL = (
    "WITH"
    + _CLEAN
    + """,
race AS (SELECT year, gp FROM stints ORDER BY year, gp LIMIT 1),
s AS (SELECT * FROM stints WHERE (year, gp) IN (SELECT (year, gp) FROM race)),
p AS (SELECT driver, count(*) AS n FROM pit_stops
      WHERE (year, gp) IN (SELECT (year, gp) FROM race) GROUP BY driver)
SELECT s.driver, count(DISTINCT s.stint) AS n_stints, sum(s.laps_run) AS clean_laps_run,
       round(avg(s.laps_run), 1) AS avg_stint_length,
       string_agg(DISTINCT s.compound, ',' ORDER BY s.compound) AS compounds_used,
       coalesce(max(p.n), 0) AS n_pit_stops
FROM s LEFT JOIN p USING (driver)
GROUP BY s.driver
ORDER BY n_stints DESC, clean_laps_run DESC, s.driver"""
)

UNDERCUT_GAIN_SQL = (
    "WITH"
    + _CLEAN
    + """,
lap_starts AS (
  SELECT year, gp, driver, lap_number AS lap, pit_in_time, epoch_us(lap_start_date) AS t FROM lap_records
  QUALIFY row_number() OVER (PARTITION BY year, gp, driver, lap_number ORDER BY received_at DESC) = 1
),
placed AS (
  SELECT *, rank() OVER (PARTITION BY year, gp, lap ORDER BY t) AS place FROM lap_starts WHERE t IS NOT NULL
),
stop AS (SELECT year, gp, driver, lap FROM pit_stops WHERE clean_for_pace = 1),
duel AS (
  SELECT e.year, e.gp, e.driver AS early, l.driver AS late, e.lap AS a, l.lap AS b
  FROM stop e JOIN stop l ON e.year = l.year AND e.gp = l.gp AND e.driver <> l.driver AND e.lap < l.lap
),
other AS (
  SELECT DISTINCT d.year, d.gp, d.early, d.late, d.a, d.b FROM duel d JOIN lap_starts o
    ON o.year = d.year AND o.gp = d.gp AND o.pit_in_time IS NOT NULL AND o.lap BETWEEN d.a AND d.b + 1
   AND ((o.driver = d.early AND o.lap <> d.a) OR (o.driver = d.late AND o.lap <> d.b))
)
SELECT d.year, d.gp, d.early, d.late, d.a, d.b, (ea.t - la.t) / 1e6, (eb.t - lb.t) / 1e6,
       ((ea.t - la.t) - (eb.t - lb.t)) / 1e6, ea.place, eb.place
FROM (SELECT * FROM duel EXCEPT SELECT * FROM other) d
JOIN placed ea ON (ea.year, ea.gp, ea.driver, ea.lap) = (d.year, d.gp, d.early, d.a)
JOIN placed la ON (la.year, la.gp, la.driver, la.lap) = (d.year, d.gp, d.late, d.a)
JOIN placed eb ON (eb.year, eb.gp, eb.driver, eb.lap) = (d.year, d.gp, d.early, d.b + 2)
JOIN placed lb ON (lb.year, lb.gp, lb.driver, lb.lap) = (d.year, d.gp, d.late, d.b + 2)
WHERE abs(ea.t - la.t) <= 3000000"""
)
