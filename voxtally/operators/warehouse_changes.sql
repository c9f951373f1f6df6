-- Tagged reviews that a load of the offline-tagged feed adds or changes.
WITH valid AS (
  SELECT feed_offset, review_id, CAST(created_at AS TIMESTAMP) AS created_at, source, product, raw_text,
         _true_sentiment, _true_root_cause, _true_urgency
  FROM feedback_feed
  WHERE COALESCE(regexp_full_match(review_id, 'FB-[0-9]{5,}'), FALSE)
    AND COALESCE(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
    AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND source IS NOT NULL AND product IS NOT NULL AND raw_text IS NOT NULL),
latest AS (SELECT * FROM valid QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY feed_offset DESC) = 1),
catalog AS (SELECT root_cause, summary FROM cause_catalog QUALIFY ROW_NUMBER() OVER (PARTITION BY root_cause ORDER BY cause_no) = 1),
tagged AS (
  SELECT l.review_id, l.created_at, l.source, l.product, l.raw_text,
         l._true_sentiment AS sentiment, l._true_root_cause AS root_cause, l._true_urgency AS urgency,
         COALESCE(c.summary, 'General feedback.') AS summary
  FROM latest l LEFT JOIN catalog c ON c.root_cause = l._true_root_cause
  WHERE l._true_sentiment IS NOT NULL AND l._true_root_cause IS NOT NULL AND l._true_urgency IS NOT NULL),
new_feedback AS (
  SELECT review_id, created_at, source, product, raw_text FROM feedback f WHERE NOT EXISTS (SELECT 1 FROM tagged g WHERE g.review_id = f.review_id)
  UNION ALL SELECT review_id, created_at, source, product, raw_text FROM tagged),
new_tags AS (
  SELECT review_id, sentiment, root_cause, urgency, summary FROM feedback_tags t WHERE NOT EXISTS (SELECT 1 FROM tagged g WHERE g.review_id = t.review_id)
  UNION ALL SELECT review_id, sentiment, root_cause, urgency, summary FROM tagged),
old_view AS (SELECT * FROM feedback JOIN feedback_tags USING (review_id)),
new_view AS (SELECT * FROM new_feedback JOIN new_tags USING (review_id))
SELECT n.review_id, CASE WHEN o.review_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       o.created_at AS old_created_at, o.root_cause AS old_root_cause, n.created_at, n.source, n.product, n.raw_text, n.sentiment, n.root_cause, n.urgency, n.summary
FROM new_view n LEFT JOIN old_view o ON o.review_id = n.review_id
WHERE o.review_id IS NULL OR n.created_at IS DISTINCT FROM o.created_at OR n.source IS DISTINCT FROM o.source OR n.product IS DISTINCT FROM o.product OR n.raw_text IS DISTINCT FROM o.raw_text OR n.sentiment IS DISTINCT FROM o.sentiment OR n.root_cause IS DISTINCT FROM o.root_cause OR n.urgency IS DISTINCT FROM o.urgency OR n.summary IS DISTINCT FROM o.summary
