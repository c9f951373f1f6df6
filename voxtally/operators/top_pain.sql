-- The six highest pain scores, ties by cause descending in binary order.
SELECT CAST(ROW_NUMBER() OVER (ORDER BY pain_score DESC, root_cause COLLATE "binary" DESC) AS INTEGER) AS rank,
       root_cause, n, pain_score
FROM (SELECT t.root_cause, COUNT(*) AS n,
             CAST(SUM(CASE t.urgency WHEN 'high' THEN 3 WHEN 'medium' THEN 2 ELSE 1 END) AS BIGINT) AS pain_score
      FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
      WHERE f.created_at >= TIMESTAMP '2026-08-23 17:00:00'
      GROUP BY 1)
QUALIFY rank <= 6
