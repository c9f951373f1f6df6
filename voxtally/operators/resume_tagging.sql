-- Current feed rows with no stored tag and no successful recorded call.
WITH valid AS (
  SELECT feed_offset, review_id, CAST(created_at AS TIMESTAMP) AS created_at, raw_text
  FROM feedback_feed
  WHERE COALESCE(regexp_full_match(review_id, 'FB-[0-9]{5,}'), FALSE)
    AND COALESCE(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
    AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND source IS NOT NULL AND product IS NOT NULL AND raw_text IS NOT NULL),
latest AS (SELECT * FROM valid QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY feed_offset DESC) = 1),
answered AS (SELECT DISTINCT unnest(item_ids) AS review_id FROM model_replies WHERE error IS NULL)
SELECT l.review_id, l.created_at, l.raw_text FROM latest l
WHERE l.review_id NOT IN (SELECT review_id FROM feedback_tags WHERE review_id IS NOT NULL)
  AND l.review_id NOT IN (SELECT review_id FROM answered WHERE review_id IS NOT NULL)
