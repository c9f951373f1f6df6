-- Feedback joined to its tags: one row per review id present in both tables.
SELECT f.review_id, f.created_at, f.source, f.product, f.raw_text,
       t.sentiment, t.root_cause, t.urgency, t.summary
FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
