-- Tagged feedback written at or after as_of - 48 hours, no upper bound.
SELECT f.review_id, f.created_at, f.source, f.product, f.raw_text,
       t.sentiment, t.root_cause, t.urgency, t.summary
FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
WHERE f.created_at >= TIMESTAMP '2026-08-28 17:00:00'
