-- Reply text of every recorded call: joined text blocks, white space and fences stripped.
WITH joined AS (
  SELECT request_id, content,
         array_to_string(list_transform(list_filter(content, lambda b: b.type = 'text'), lambda b: COALESCE(b.text, '')), '') AS t
  FROM model_replies),
s1 AS (SELECT request_id, content, regexp_replace(t, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t FROM joined),
s2 AS (SELECT request_id, content,
              CASE WHEN starts_with(t, '```json') THEN substr(t, 8) WHEN starts_with(t, '```') THEN substr(t, 4) ELSE t END AS t
       FROM s1),
s3 AS (SELECT request_id, content, CASE WHEN ends_with(t, '```') THEN substr(t, 1, length(t) - 3) ELSE t END AS t FROM s2)
SELECT request_id, CASE WHEN content IS NULL THEN NULL
                        ELSE regexp_replace(t, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') END AS reply_text
FROM s3
