-- Current feed rows numbered by created_at, ties by review id in binary order.
WITH valid AS (
  SELECT feed_offset, review_id, CAST(created_at AS TIMESTAMP) AS created_at
  FROM feedback_feed
  WHERE COALESCE(regexp_full_match(review_id, 'FB-[0-9]{5,}'), FALSE)
    AND COALESCE(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
    AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND source IS NOT NULL AND product IS NOT NULL AND raw_text IS NOT NULL),
latest AS (SELECT * FROM valid QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY feed_offset DESC) = 1)
SELECT ROW_NUMBER() OVER (ORDER BY created_at, review_id COLLATE "binary") AS seq, review_id, created_at FROM latest
