-- Tagged rows per calendar day by sentiment, and the percent negative.
SELECT day, total, positive, neutral, negative,
       CAST((2000 * negative + total) // (2 * total) AS DOUBLE) / 10.0 AS pct_negative
FROM (SELECT CAST(f.created_at AS DATE) AS day, COUNT(*) AS total,
             CAST(COUNT(*) FILTER (WHERE t.sentiment = 'positive') AS BIGINT) AS positive,
             CAST(COUNT(*) FILTER (WHERE t.sentiment = 'neutral') AS BIGINT) AS neutral,
             CAST(COUNT(*) FILTER (WHERE t.sentiment = 'negative') AS BIGINT) AS negative
      FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
      GROUP BY 1)
