-- Baseline days with rows, their mean and population deviation per cause.
WITH daily AS (
  SELECT t.root_cause, CAST(f.created_at AS DATE) AS day, COUNT(*) AS n
  FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
  GROUP BY 1, 2)
SELECT root_cause, COUNT(*) AS baseline_days, AVG(n) AS mean_n, STDDEV_POP(n) AS stddev_n
FROM daily WHERE day BETWEEN DATE '2026-07-29' AND DATE '2026-08-27'
GROUP BY 1
