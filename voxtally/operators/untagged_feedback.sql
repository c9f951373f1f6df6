-- Feedback rows with no tag.
SELECT f.* FROM feedback f WHERE NOT EXISTS (SELECT 1 FROM feedback_tags t WHERE t.review_id = f.review_id)
