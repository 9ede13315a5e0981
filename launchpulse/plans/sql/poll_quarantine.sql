-- Landed polls that cannot be ingested as a whole, with the first reason.
WITH polls AS (
    SELECT DISTINCT ON (poll_seq) poll_seq, day, polled_at, body FROM post_polls
), classified AS (
    SELECT poll_seq, day,
           CASE WHEN body IS NULL THEN 'null_body'
                WHEN regexp_matches(body, '^\s*$') THEN 'empty'
                WHEN NOT json_valid(body) THEN 'malformed'
                WHEN json_type(json_extract(body, '$.posts')) IS DISTINCT FROM 'ARRAY'
                     OR json_array_length(json_extract(body, '$.posts')) = 0 THEN 'no_posts'
           END AS reason, body
    FROM polls
), bad AS (
    SELECT c.poll_seq, count(*) AS n_bad
    FROM classified c, json_each(json_extract(c.body, '$.posts')) e
    WHERE c.reason IS NULL AND json_type(e.value->'id') IS DISTINCT FROM 'UBIGINT'
      AND json_type(e.value->'id') IS DISTINCT FROM 'BIGINT'
    GROUP BY c.poll_seq
)
SELECT c.poll_seq, c.day, coalesce(c.reason, 'post_without_id') AS reason,
       CASE WHEN c.reason IS NULL THEN b.n_bad END AS n_bad
FROM classified c LEFT JOIN bad b USING (poll_seq)
WHERE c.reason IS NOT NULL OR b.n_bad > 0
