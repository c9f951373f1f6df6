-- Stored tags against the current feed rows' ground-truth labels, per field.
WITH valid AS (
  SELECT feed_offset, review_id, CAST(created_at AS TIMESTAMP) AS created_at, source, product, raw_text,
         _true_sentiment, _true_root_cause, _true_urgency
  FROM feedback_feed
  WHERE COALESCE(regexp_full_match(review_id, 'FB-[0-9]{5,}'), FALSE)
    AND COALESCE(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
    AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND source IS NOT NULL AND product IS NOT NULL AND raw_text IS NOT NULL),
latest AS (SELECT * FROM valid QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY feed_offset DESC) = 1),
pairs AS (
  SELECT 'sentiment' AS field, l._true_sentiment AS truth, t.sentiment AS predicted
  FROM feedback_tags t JOIN latest l ON l.review_id = t.review_id
  UNION ALL SELECT 'root_cause', l._true_root_cause, t.root_cause FROM feedback_tags t JOIN latest l ON l.review_id = t.review_id
  UNION ALL SELECT 'urgency', l._true_urgency, t.urgency FROM feedback_tags t JOIN latest l ON l.review_id = t.review_id),
fields AS (SELECT * FROM (VALUES ('sentiment'), ('root_cause'), ('urgency')) v(field))
SELECT f.field,
       CAST(COUNT(p.truth) AS BIGINT) AS n,
       CAST(COUNT(*) FILTER (WHERE p.truth = p.predicted) AS BIGINT) AS correct,
       CASE WHEN COUNT(p.truth) > 0 THEN COUNT(*) FILTER (WHERE p.truth = p.predicted) / COUNT(p.truth) END AS accuracy
FROM fields f LEFT JOIN pairs p ON p.field = f.field GROUP BY f.field
