-- Days on which a cause's spike alert switches on or off, from the as-of-midnight history.
WITH e AS (
  SELECT f.created_at, t.root_cause FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id),
bounds AS (SELECT MIN(CAST(created_at AS DATE)) AS lo, MAX(CAST(created_at AS DATE)) AS hi FROM e),
as_of_days AS (
  SELECT CAST(d AS DATE) AS as_of_day FROM bounds,
  range(bounds.lo + INTERVAL 1 DAY, bounds.hi + INTERVAL 2 DAY, INTERVAL 1 DAY) r(d)),
daily AS (SELECT root_cause, CAST(created_at AS DATE) AS day, COUNT(*) AS n FROM e GROUP BY 1, 2),
base AS (
  SELECT a.as_of_day, d.root_cause, AVG(d.n) AS mean_n, STDDEV_POP(d.n) AS sd
  FROM as_of_days a JOIN daily d ON d.day BETWEEN a.as_of_day - 32 AND a.as_of_day - 3
  GROUP BY 1, 2),
recent AS (
  SELECT a.as_of_day, e.root_cause, COUNT(*) AS n_last_48h
  FROM as_of_days a JOIN e ON e.created_at >= CAST(a.as_of_day AS TIMESTAMP) - INTERVAL 48 HOUR
                    AND e.created_at <= CAST(a.as_of_day AS TIMESTAMP)
  GROUP BY 1, 2),
scored AS (
  SELECT r.as_of_day, r.root_cause, r.n_last_48h, b.mean_n, b.sd,
         CASE WHEN b.sd <> 0 THEN (r.n_last_48h / 2.0::DOUBLE - b.mean_n) / b.sd END AS z
  FROM recent r JOIN base b ON r.as_of_day = b.as_of_day AND r.root_cause = b.root_cause),
history AS (
  SELECT as_of_day, root_cause, n_last_48h, ROUND(z, 2) AS z_score,
         CASE WHEN z > 2 THEN 'ANOMALY - investigate' ELSE 'normal' END AS flag
  FROM scored),
placed AS (
  SELECT *, CASE WHEN LAG(as_of_day) OVER w = as_of_day - 1 THEN LAG(flag) OVER w END AS previous_flag,
         COALESCE(LEAD(as_of_day) OVER w > as_of_day + 1, as_of_day < (SELECT MAX(as_of_day) FROM history)) AS silent
  FROM history WINDOW w AS (PARTITION BY root_cause ORDER BY as_of_day))
SELECT root_cause, as_of_day, previous_flag, flag, n_last_48h, z_score FROM placed
WHERE (previous_flag IS NULL AND flag <> 'normal') OR (previous_flag IS NOT NULL AND flag <> previous_flag)
UNION ALL
SELECT root_cause, as_of_day + 1, flag, 'normal', NULL, NULL FROM placed WHERE silent AND flag <> 'normal'
