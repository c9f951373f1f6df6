-- Runs of flagged days per root cause, with the feedback behind each.
WITH history AS (
    -- The spike detector as of every midnight from the first day + 1 to the last day + 1.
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
      FROM recent r JOIN base b ON r.as_of_day = b.as_of_day AND r.root_cause = b.root_cause)
    SELECT as_of_day, root_cause, n_last_48h, ROUND(mean_n, 2) AS baseline_daily_mean,
           ROUND(sd, 2) AS baseline_daily_stddev, ROUND(z, 2) AS z_score,
           CASE WHEN z > 2 THEN 'ANOMALY - investigate' ELSE 'normal' END AS flag
    FROM scored
), flagged AS (
    SELECT *, as_of_day - CAST(row_number() OVER (PARTITION BY root_cause ORDER BY as_of_day) AS INTEGER) AS run
    FROM history WHERE flag = 'ANOMALY - investigate'
), runs AS (
    SELECT root_cause, min(as_of_day) AS first_day, max(as_of_day) AS last_day, max(z_score) AS peak_z FROM flagged GROUP BY root_cause, run
), e AS (
    SELECT f.*, t.root_cause, t.urgency FROM feedback f JOIN feedback_tags t USING (review_id)
), inside AS (
    SELECT r.*, e.* EXCLUDE (root_cause) FROM runs r JOIN e ON e.root_cause = r.root_cause
    AND e.created_at BETWEEN CAST(r.first_day AS TIMESTAMP) - INTERVAL 48 HOUR AND CAST(r.last_day AS TIMESTAMP)
), products AS (
    SELECT root_cause, first_day, product, count(*) AS n FROM inside GROUP BY ALL
)
SELECT root_cause, first_day, last_day,
    last_day = (SELECT CAST(max(created_at) AS DATE) + 1 FROM e) AS ongoing, peak_z,
    count(*) AS n, count(*) FILTER (urgency = 'high') AS n_high, count(DISTINCT product) AS products,
    (SELECT p.product FROM products p WHERE p.root_cause = i.root_cause AND p.first_day = i.first_day ORDER BY p.n DESC, p.product LIMIT 1) AS top_product,
    list(review_id ORDER BY created_at DESC, review_id)[1:6] AS newest_ids
FROM inside i GROUP BY root_cause, first_day, last_day, peak_z
