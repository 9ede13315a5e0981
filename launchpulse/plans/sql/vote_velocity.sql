-- Votes within six hours of launch and the peak hourly gain rate per product.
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
), obs AS (
    SELECT DISTINCT ON (id, poll_seq) * FROM posts ORDER BY id, poll_seq, pos
), firsts AS (
    SELECT DISTINCT ON (id) id, name, tagline, created_at, post_day AS day, discussion_url,
           redirect_url, maker_inside, user_id AS hunter_id, user_name AS hunter_name, poll_seq AS first_seq
    FROM posts ORDER BY id, poll_seq, pos
), lasts AS (
    SELECT DISTINCT ON (id) id, votes_count, comments_count
    FROM posts ORDER BY id, poll_seq DESC, pos
), facts AS (
    SELECT f.*, l.votes_count, l.comments_count,
           CAST(timezone('America/Los_Angeles', f.created_at) AS DATE) AS launch_day
    FROM firsts f JOIN lasts l USING (id)
), v AS (
    SELECT o.id, o.poll_seq, o.polled_at, o.votes_count, f.created_at,
           epoch_us(o.polled_at) - epoch_us(lag(o.polled_at) OVER w) AS dt,
           o.votes_count - lag(o.votes_count) OVER w AS dv
    FROM obs o JOIN facts f USING (id)
    WHERE o.votes_count IS NOT NULL
    WINDOW w AS (PARTITION BY o.id ORDER BY o.polled_at, o.poll_seq)
), agg AS (
    SELECT id,
           last(votes_count ORDER BY polled_at, poll_seq)
               FILTER (WHERE polled_at <= created_at + INTERVAL 6 HOUR) AS votes_6h,
           max(CASE WHEN dt > 60000000 THEN dv / (dt / 3600000000.0) END) AS peak_rate
    FROM v GROUP BY id
)
SELECT f.id AS product_id, a.votes_6h, a.peak_rate FROM facts f LEFT JOIN agg a USING (id)
