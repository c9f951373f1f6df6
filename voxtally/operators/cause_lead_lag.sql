WITH daily AS (
    SELECT t.root_cause, CAST(f.created_at AS DATE) AS day, count(*) AS n FROM feedback f JOIN feedback_tags t USING (review_id) GROUP BY ALL
), bounds AS (
    SELECT min(day) AS first, max(day) AS last FROM daily
), series AS (
    SELECT c.root_cause, CAST(d AS DATE) AS day, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT root_cause FROM daily) c, bounds, range(first, last + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
    LEFT JOIN daily ON daily.root_cause = c.root_cause AND daily.day = CAST(d AS DATE)
)
SELECT x.root_cause AS leader, y.root_cause AS follower, CAST(lag AS INTEGER) AS lag_days,
    CASE WHEN count(*) > 1 AND min(x.n) < max(x.n) AND min(y.n) < max(y.n) THEN corr(x.n, y.n) END AS correlation
FROM series x JOIN range(1, 8) l(lag) ON true JOIN series y ON y.day = x.day + CAST(lag AS INTEGER) AND x.root_cause <> y.root_cause
GROUP BY ALL
