WITH log AS (
    SELECT DISTINCT prediction_id, source, scored_at, probability FROM prediction_log
    WHERE model_version = 'v2' AND probability IS NOT NULL AND NOT isnan(probability)
),
base AS (SELECT probability AS v FROM log WHERE source = 'oof'),
live AS (
    SELECT date_trunc('week', scored_at AT TIME ZONE 'UTC') AS window_start,
           date_trunc('week', scored_at AT TIME ZONE 'UTC') + INTERVAL 7 DAY AS window_end,
           probability AS v
    FROM log WHERE source = 'live'
),
windows AS (
    SELECT window_start, window_end, COUNT(*) AS rows, AVG(v) AS mean_probability FROM live GROUP BY window_start, window_end
),
per_value AS (
    SELECT w.window_start, x.v, SUM(x.nb) AS nb, SUM(x.nc) AS nc
    FROM windows w,
         LATERAL (SELECT v, 1 AS nb, 0 AS nc FROM base
                  UNION ALL SELECT v, 0, 1 FROM live WHERE live.window_start = w.window_start) x
    GROUP BY w.window_start, x.v
),
cdf AS (
    SELECT window_start, v,
           SUM(nb) OVER (PARTITION BY window_start ORDER BY v ROWS UNBOUNDED PRECEDING) / SUM(nb) OVER (PARTITION BY window_start) AS fb,
           SUM(nc) OVER (PARTITION BY window_start ORDER BY v ROWS UNBOUNDED PRECEDING) / SUM(nc) OVER (PARTITION BY window_start) AS fc,
           LEAD(v) OVER (PARTITION BY window_start ORDER BY v) AS nxt
    FROM per_value
),
w AS (SELECT window_start, SUM(CASE WHEN nxt IS NULL THEN 0 ELSE abs(fb - fc) * (nxt - v) END) AS w FROM cdf GROUP BY window_start),
s AS (SELECT greatest(stddev_pop(v), 0.001) AS s, COUNT(*) AS n FROM base)
SELECT windows.window_start, windows.window_end, windows.rows, windows.mean_probability,
       CASE WHEN s.n > 0 THEN w.w / s.s END AS distance,
       COALESCE(CASE WHEN s.n > 0 THEN w.w / s.s END >= 0.1, false) AS drifted
FROM windows JOIN w ON windows.window_start = w.window_start, s
