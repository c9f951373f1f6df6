-- The six newest billing rows of the last 48 hours, ties by review id ascending.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY f.created_at DESC, f.review_id COLLATE "binary") AS INTEGER) AS rank,
       f.review_id, f.created_at, t.urgency, t.summary, f.raw_text
FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
WHERE t.root_cause = 'billing' AND f.created_at >= TIMESTAMP '2026-08-28 17:00:00'
QUALIFY rank <= 6
