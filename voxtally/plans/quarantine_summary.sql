-- Rejected feed rows per arrival day and first broken rule.
SELECT day, reason, COUNT(*) AS n FROM (
  SELECT CAST(ingested_at AS DATE) AS day, CASE
    WHEN NOT COALESCE(regexp_full_match(review_id, 'FB-[0-9]{5,}'), FALSE) THEN 'bad_review_id'
    WHEN NOT (COALESCE(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
              AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_created_at'
    WHEN source IS NULL THEN 'missing_source'
    WHEN product IS NULL THEN 'missing_product'
    WHEN raw_text IS NULL THEN 'missing_raw_text'
  END AS reason FROM feedback_feed)
WHERE reason IS NOT NULL GROUP BY 1, 2
