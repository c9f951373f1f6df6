-- Tagged rows per ISO week (starting Monday) and root cause.
SELECT CAST(date_trunc('week', f.created_at) AS DATE) AS week_start, t.root_cause, COUNT(*) AS n
FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
GROUP BY 1, 2
