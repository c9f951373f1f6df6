-- Spike alerts over the warehouse after loading offline-tagged feed rows.
WITH valid AS (
  SELECT feed_offset, review_id, CAST(created_at AS TIMESTAMP) AS created_at, source, product, raw_text,
         _true_sentiment, _true_root_cause, _true_urgency
  FROM feedback_feed
  WHERE COALESCE(regexp_full_match(review_id, 'FB-[0-9]{5,}'), FALSE)
    AND COALESCE(regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), FALSE)
    AND try_strptime(created_at, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND source IS NOT NULL AND product IS NOT NULL AND raw_text IS NOT NULL),
latest AS (SELECT * FROM valid QUALIFY ROW_NUMBER() OVER (PARTITION BY review_id ORDER BY feed_offset DESC) = 1),
catalog AS (SELECT root_cause, summary FROM cause_catalog QUALIFY ROW_NUMBER() OVER (PARTITION BY root_cause ORDER BY cause_no) = 1),
tagged AS (
  SELECT l.review_id, l.created_at, l.source, l.product, l.raw_text,
         l._true_sentiment AS sentiment, l._true_root_cause AS root_cause, l._true_urgency AS urgency,
         COALESCE(c.summary, 'General feedback.') AS summary
  FROM latest l LEFT JOIN catalog c ON c.root_cause = l._true_root_cause
  WHERE l._true_sentiment IS NOT NULL AND l._true_root_cause IS NOT NULL AND l._true_urgency IS NOT NULL),
new_feedback AS (
  SELECT review_id, created_at FROM feedback f WHERE NOT EXISTS (SELECT 1 FROM tagged g WHERE g.review_id = f.review_id)
  UNION ALL SELECT review_id, created_at FROM tagged),
new_tags AS (
  SELECT review_id, root_cause FROM feedback_tags t WHERE NOT EXISTS (SELECT 1 FROM tagged g WHERE g.review_id = t.review_id)
  UNION ALL SELECT review_id, root_cause FROM tagged),
e AS (SELECT f.created_at, t.root_cause FROM new_feedback f JOIN new_tags t ON f.review_id = t.review_id),
daily AS (SELECT root_cause, CAST(created_at AS DATE) AS day, COUNT(*) AS n FROM e GROUP BY 1, 2),
base AS (
  SELECT root_cause, AVG(n) AS mean_n, STDDEV_POP(n) AS sd FROM daily
  WHERE day BETWEEN DATE '2026-07-29' AND DATE '2026-08-27' GROUP BY 1),
recent AS (
  SELECT root_cause, COUNT(*) AS n_last_48h FROM e
  WHERE created_at >= TIMESTAMP '2026-08-28 17:00:00' GROUP BY 1),
scored AS (
  SELECT r.root_cause, r.n_last_48h, b.mean_n, b.sd,
         CASE WHEN b.sd <> 0 THEN (r.n_last_48h / 2.0::DOUBLE - b.mean_n) / b.sd END AS z
  FROM recent r JOIN base b ON r.root_cause = b.root_cause)
SELECT root_cause, n_last_48h, ROUND(mean_n, 2) AS baseline_daily_mean, ROUND(sd, 2) AS baseline_daily_stddev,
       ROUND(z, 2) AS z_score, CASE WHEN z > 2 THEN 'ANOMALY - investigate' ELSE 'normal' END AS flag
FROM scored
