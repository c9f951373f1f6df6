-- Tag rows whose review id has no feedback row.
SELECT t.* FROM feedback_tags t WHERE NOT EXISTS (SELECT 1 FROM feedback f WHERE f.review_id = t.review_id)
