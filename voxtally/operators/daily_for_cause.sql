-- Tagged billing rows per calendar day.
SELECT CAST(f.created_at AS DATE) AS day, COUNT(*) AS n
FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
WHERE t.root_cause = 'billing'
GROUP BY 1
