-- Spike alerts with a zero-filled 30-day baseline; causes without baseline rows score too.
WITH e AS (
  SELECT f.created_at, t.root_cause FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-07-29', DATE '2026-08-28', INTERVAL 1 DAY) r(d)),
recent AS (
  SELECT root_cause, COUNT(*) AS n_last_48h FROM e
  WHERE created_at >= TIMESTAMP '2026-08-28 17:00:00' GROUP BY 1),
daily AS (SELECT root_cause, CAST(created_at AS DATE) AS day, COUNT(*) AS n FROM e GROUP BY 1, 2),
filled AS (
  SELECT r.root_cause, d.day, COALESCE(x.n, 0) AS n
  FROM recent r CROSS JOIN days d LEFT JOIN daily x ON x.root_cause = r.root_cause AND x.day = d.day),
base AS (SELECT root_cause, AVG(n) AS mean_n, STDDEV_POP(n) AS sd FROM filled GROUP BY 1),
scored AS (
  SELECT r.root_cause, r.n_last_48h, b.mean_n, b.sd,
         CASE WHEN b.sd > 1e-12 THEN (r.n_last_48h / 2.0::DOUBLE - b.mean_n) / b.sd END AS z
  FROM recent r JOIN base b ON r.root_cause = b.root_cause)
SELECT root_cause, n_last_48h, ROUND(mean_n, 2) AS baseline_daily_mean, ROUND(sd, 2) AS baseline_daily_stddev,
       ROUND(z, 2) AS z_score, CASE WHEN z > 2 THEN 'ANOMALY - investigate' ELSE 'normal' END AS flag
FROM scored
