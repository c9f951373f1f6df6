-- Rows per cause at or after as_of - 48 hours.
SELECT t.root_cause, COUNT(*) AS n_last_48h
FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
WHERE f.created_at >= TIMESTAMP '2026-08-28 17:00:00'
GROUP BY 1
