-- Daily volume with display labels.
SELECT day, root_cause, n, replace(root_cause, '_', ' ') AS cause_label, strftime(day, '%m-%d') AS day_label
FROM (SELECT CAST(f.created_at AS DATE) AS day, t.root_cause, COUNT(*) AS n
      FROM feedback f JOIN feedback_tags t ON f.review_id = t.review_id
      GROUP BY 1, 2)
