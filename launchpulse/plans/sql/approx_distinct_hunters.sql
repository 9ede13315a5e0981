-- Exact distinct hunters and products per feed day (the estimates must match
-- these within 5 %, and exactly below 100).
WITH polls AS (
    SELECT DISTINCT ON (poll_seq) poll_seq, day, polled_at, body FROM post_polls
), raw_posts AS (
    SELECT p.poll_seq, p.day AS feed_day, p.polled_at, CAST(e.key AS BIGINT) AS pos, e.value AS post
    FROM polls p,
         json_each(CASE WHEN json_valid(p.body)
                         AND json_type(json_extract(p.body, '$.posts')) = 'ARRAY'
                        THEN json_extract(p.body, '$.posts') END) e
), posts AS (
    SELECT * FROM (
        SELECT poll_seq, feed_day, polled_at, pos,
               CASE WHEN json_type(post->'id') IN ('UBIGINT', 'BIGINT') THEN CAST(post->>'id' AS BIGINT) END AS id,
               post->>'name' AS name, post->>'tagline' AS tagline,
               CASE WHEN regexp_matches(post->>'created_at', '(Z|[+-][0-9]{2}:?[0-9]{2})$')
                    THEN TRY_CAST(post->>'created_at' AS TIMESTAMPTZ) END AS created_at,
               TRY_CAST(post->>'day' AS DATE) AS post_day,
               post->>'discussion_url' AS discussion_url, post->>'redirect_url' AS redirect_url,
               CASE WHEN json_type(post->'maker_inside') = 'BOOLEAN' THEN CAST(post->>'maker_inside' AS BOOLEAN) END AS maker_inside,
               CASE WHEN json_type(post->'user'->'id') IN ('UBIGINT', 'BIGINT') THEN CAST(post->'user'->>'id' AS BIGINT) END AS user_id,
               post->'user'->>'name' AS user_name,
               CASE WHEN json_type(post->'votes_count') IN ('UBIGINT', 'BIGINT') THEN CAST(post->>'votes_count' AS BIGINT) END AS votes_count,
               CASE WHEN json_type(post->'comments_count') IN ('UBIGINT', 'BIGINT') THEN CAST(post->>'comments_count' AS BIGINT) END AS comments_count
        FROM raw_posts
    ) WHERE id IS NOT NULL
)
SELECT feed_day AS day, count(DISTINCT user_id) AS hunters, count(DISTINCT id) AS products
FROM posts GROUP BY feed_day
