-- Daily total and daily billing count, one row per day with rows.
SELECT CAST(f.created_at AS DATE) AS day, COUNT(*) AS total,
       CAST(COUNT(*) FILTER (WHERE t.root_cause = 'billing') AS BIGINT) AS cause_n
FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
GROUP BY 1
