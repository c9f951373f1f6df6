-- Versions of each review in the feed, with the offsets between which each held.
WITH valid AS (
  SELECT feed_offset, review_id, CAST(created_at AS TIMESTAMP) AS created_at, source, product, raw_text,
         _true_sentiment, _true_root_cause, _true_urgency, ingested_at
  FROM feedback_feed
  WHERE COALESCE(regexp_full_match(review_id, 'FB-[0-9]{5,}'), FALSE)
    AND COALESCE(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
    AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND source IS NOT NULL AND product IS NOT NULL AND raw_text IS NOT NULL),
deliveries AS (SELECT DISTINCT ON (feed_offset) * FROM valid),
compared AS (
  SELECT *, ROW(created_at, source, product, raw_text, _true_sentiment, _true_root_cause, _true_urgency) IS DISTINCT FROM LAG(ROW(created_at, source, product, raw_text, _true_sentiment, _true_root_cause, _true_urgency)) OVER w AS changed,
         ROW_NUMBER() OVER w AS place
  FROM deliveries WINDOW w AS (PARTITION BY review_id ORDER BY feed_offset))
SELECT review_id, ROW_NUMBER() OVER w AS version, feed_offset AS from_offset, LEAD(feed_offset) OVER w AS to_offset,
       created_at, source, product, raw_text, _true_sentiment, _true_root_cause, _true_urgency, ingested_at
FROM compared WHERE changed OR place = 1
WINDOW w AS (PARTITION BY review_id ORDER BY feed_offset)
