-- The warehouse's declared rules as violation counts.
WITH fk AS (SELECT review_id, COUNT(*) AS c FROM feedback WHERE review_id IS NOT NULL GROUP BY 1),
tk AS (SELECT review_id, COUNT(*) AS c FROM feedback_tags WHERE review_id IS NOT NULL GROUP BY 1)
SELECT 'feedback' AS table_name, 'not_null:review_id' AS rule, CAST(COUNT(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS violations FROM feedback
UNION ALL SELECT 'feedback', 'not_null:created_at', COUNT(*) FILTER (WHERE created_at IS NULL) FROM feedback
UNION ALL SELECT 'feedback', 'not_null:source', COUNT(*) FILTER (WHERE source IS NULL) FROM feedback
UNION ALL SELECT 'feedback', 'not_null:product', COUNT(*) FILTER (WHERE product IS NULL) FROM feedback
UNION ALL SELECT 'feedback', 'not_null:raw_text', COUNT(*) FILTER (WHERE raw_text IS NULL) FROM feedback
UNION ALL SELECT 'feedback', 'primary_key', CAST(COALESCE(SUM(c) FILTER (WHERE c > 1), 0) AS BIGINT) FROM fk
UNION ALL SELECT 'feedback_tags', 'not_null:review_id', COUNT(*) FILTER (WHERE review_id IS NULL) FROM feedback_tags
UNION ALL SELECT 'feedback_tags', 'not_null:sentiment', COUNT(*) FILTER (WHERE sentiment IS NULL) FROM feedback_tags
UNION ALL SELECT 'feedback_tags', 'not_null:root_cause', COUNT(*) FILTER (WHERE root_cause IS NULL) FROM feedback_tags
UNION ALL SELECT 'feedback_tags', 'not_null:urgency', COUNT(*) FILTER (WHERE urgency IS NULL) FROM feedback_tags
UNION ALL SELECT 'feedback_tags', 'primary_key', CAST(COALESCE(SUM(c) FILTER (WHERE c > 1), 0) AS BIGINT) FROM tk
UNION ALL SELECT 'feedback_tags', 'foreign_key', COUNT(*) FROM feedback_tags t
  WHERE t.review_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM feedback f WHERE f.review_id = t.review_id)
