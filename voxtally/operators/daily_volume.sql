-- Tagged rows per calendar day and root cause.
SELECT CAST(f.created_at AS DATE) AS day, t.root_cause, COUNT(*) AS n
FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
GROUP BY 1, 2
