-- Feedback with its calendar day, as read back from the day-partitioned layout.
SELECT review_id, created_at, source, product, raw_text, CAST(created_at AS DATE) AS day FROM feedback
