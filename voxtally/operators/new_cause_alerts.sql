-- Causes with rows in the last 48 hours and none on the baseline days.
WITH e AS (
  SELECT f.created_at, t.root_cause FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id)
SELECT root_cause,
       CAST(COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2026-08-28 17:00:00') AS BIGINT) AS n_last_48h,
       MIN(created_at) AS first_seen
FROM e GROUP BY 1
HAVING COUNT(*) FILTER (WHERE created_at >= TIMESTAMP '2026-08-28 17:00:00') > 0
   AND COUNT(*) FILTER (WHERE CAST(created_at AS DATE) BETWEEN DATE '2026-07-29' AND DATE '2026-08-27') = 0
