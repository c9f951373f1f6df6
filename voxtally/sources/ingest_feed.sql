-- Valid feed rows, typed; repeats kept.
SELECT feed_offset, review_id, CAST(created_at AS TIMESTAMP) AS created_at, source, product, raw_text,
       _true_sentiment, _true_root_cause, _true_urgency, ingested_at
FROM feedback_feed
WHERE COALESCE(regexp_full_match(review_id, 'FB-[0-9]{5,}'), FALSE)
  AND COALESCE(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
  AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  AND source IS NOT NULL AND product IS NOT NULL AND raw_text IS NOT NULL
