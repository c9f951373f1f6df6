WITH enriched AS (
    SELECT t.root_cause, f.created_at, CAST(f.created_at AS DATE) AS day, list_distinct(regexp_extract_all(lower(f.raw_text), '\p{L}+')) AS words
    FROM feedback f JOIN feedback_tags t USING (review_id)
), daily AS (
    SELECT root_cause, day, count(*) AS n FROM enriched
    WHERE day BETWEEN DATE '2026-07-29' AND DATE '2026-08-27' GROUP BY ALL
), baseline AS (
    SELECT root_cause, avg(n) AS mean, stddev_pop(n) AS sd, sum(n) AS n_rows FROM daily GROUP BY ALL
), recent AS (
    SELECT root_cause, count(*) AS n_rows FROM enriched WHERE created_at >= TIMESTAMP '2026-08-28 17:00:00' GROUP BY ALL
), flagged AS (
    SELECT root_cause, r.n_rows AS recent_rows, b.n_rows AS baseline_rows
    FROM recent r JOIN baseline b USING (root_cause)
    WHERE b.sd > 0 AND (r.n_rows / 2 - b.mean) / b.sd > 2
), counted AS (
    SELECT root_cause, unnest(words) AS word, created_at, day FROM enriched JOIN flagged USING (root_cause)
), words AS (
    SELECT root_cause, word,
        count(*) FILTER (created_at >= TIMESTAMP '2026-08-28 17:00:00') AS n_recent,
        count(*) FILTER (day BETWEEN DATE '2026-07-29' AND DATE '2026-08-27') AS n_baseline
    FROM counted GROUP BY ALL
)
SELECT root_cause, word, n_recent, n_baseline,
    CASE WHEN n_baseline > 0 THEN (n_recent / recent_rows) / (n_baseline / baseline_rows) END AS lift
FROM words JOIN flagged USING (root_cause)
WHERE n_recent > 0
