WITH RECURSIVE complaints AS (
    SELECT f.review_id, f.created_at, list_sort(list_distinct(regexp_extract_all(lower(f.raw_text), '\p{L}+'))) AS words
    FROM feedback f JOIN feedback_tags t USING (review_id)
    WHERE t.sentiment = 'negative'
), sets AS (
    SELECT words, min(review_id) AS id FROM complaints WHERE len(words) > 0 GROUP BY words
), alike AS (
    SELECT a.id AS a, b.id AS b
    FROM sets a JOIN sets b ON 10 * least(len(a.words), len(b.words)) >= 7 * greatest(len(a.words), len(b.words))
    WHERE 10 * len(list_intersect(a.words, b.words)) >= 7 * (len(a.words) + len(b.words) - len(list_intersect(a.words, b.words)))
), reached AS (
    SELECT a, b FROM alike
    UNION
    SELECT r.a, l.b FROM reached r JOIN alike l ON r.b = l.a
), clusters AS (
    SELECT a AS id, min(b) AS cluster_id FROM reached GROUP BY a
)
SELECT cluster_id, count(*) AS n, count(*) FILTER (created_at >= TIMESTAMP '2026-08-28 17:00:00') AS n_last_48h, min(created_at) AS first_seen
FROM complaints JOIN sets USING (words) JOIN clusters USING (id)
GROUP BY cluster_id
