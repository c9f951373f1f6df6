-- Urgency-weighted volume per cause over the seven days before as_of, no upper bound.
SELECT t.root_cause, COUNT(*) AS n,
       CAST(SUM(CASE t.urgency WHEN 'high' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END) AS BIGINT) AS pain_score
FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
WHERE f.created_at >= TIMESTAMP '2026-08-23 17:00:00'
GROUP BY 1
