-- Volume, high-urgency count and percent negative per root cause and source.
SELECT root_cause, source, total, high_urgency_count,
       CAST((2000 * negative + total) // (2 * total) AS DOUBLE) / 10.0 AS pct_negative
FROM (SELECT t.root_cause, f.source, COUNT(*) AS total,
             CAST(COUNT(*) FILTER (WHERE t.urgency = 'high') AS BIGINT) AS high_urgency_count,
             CAST(COUNT(*) FILTER (WHERE t.sentiment = 'negative') AS BIGINT) AS negative
      FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
      GROUP BY 1, 2)
