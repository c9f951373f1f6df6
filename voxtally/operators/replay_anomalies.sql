-- Spike alerts as of 2026-08-29 12:00:00, seeing only rows written up to then.
WITH e AS (
  SELECT f.created_at, t.root_cause FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
  WHERE f.created_at <= TIMESTAMP '2026-08-29 12:00:00'),
daily AS (SELECT root_cause, CAST(created_at AS DATE) AS day, COUNT(*) AS n FROM e GROUP BY 1, 2),
base AS (
  SELECT root_cause, AVG(n) AS mean_n, STDDEV_POP(n) AS sd FROM daily
  WHERE day BETWEEN DATE '2026-07-28' AND DATE '2026-08-26' GROUP BY 1),
recent AS (
  SELECT root_cause, COUNT(*) AS n_last_48h FROM e
  WHERE created_at >= TIMESTAMP '2026-08-27 12:00:00' GROUP BY 1),
scored AS (
  SELECT r.root_cause, r.n_last_48h, b.mean_n, b.sd,
         CASE WHEN b.sd <> 0 THEN (r.n_last_48h / 2.0::DOUBLE - b.mean_n) / b.sd END AS z
  FROM recent r JOIN base b ON r.root_cause = b.root_cause)
SELECT root_cause, n_last_48h, ROUND(mean_n, 2) AS baseline_daily_mean, ROUND(sd, 2) AS baseline_daily_stddev,
       ROUND(z, 2) AS z_score, CASE WHEN z > 2 THEN 'ANOMALY - investigate' ELSE 'normal' END AS flag
FROM scored
