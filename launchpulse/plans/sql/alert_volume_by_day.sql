-- Replayed alerts per Los Angeles day of the firing poll and tier.
WITH RECURSIVE polls AS (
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
), numbered AS (
    SELECT id, poll_seq, polled_at, votes_count, CASE WHEN votes_count > 200 THEN 200 WHEN votes_count > 100 THEN 100 WHEN votes_count > 50 THEN 50 END AS tier,
           row_number() OVER (PARTITION BY id ORDER BY poll_seq) AS n
    FROM obs
), seeds AS (
    SELECT product_id, max(num_votes) AS s FROM notifications GROUP BY product_id
), walk AS (
    SELECT o.id, o.n, o.poll_seq, o.polled_at, o.tier, o.votes_count,
           coalesce(o.tier > coalesce(s.s, 0), false) AS fired,
           CASE WHEN o.tier > coalesce(s.s, 0) THEN o.votes_count ELSE coalesce(s.s, 0) END AS state
    FROM numbered o LEFT JOIN seeds s ON s.product_id = o.id
    WHERE o.n = 1
    UNION ALL
    SELECT o.id, o.n, o.poll_seq, o.polled_at, o.tier, o.votes_count,
           coalesce(o.tier > w.state, false),
           CASE WHEN o.tier > w.state THEN o.votes_count ELSE w.state END
    FROM walk w JOIN numbered o ON o.id = w.id AND o.n = w.n + 1
), fired AS (
    SELECT id AS product_id, poll_seq, polled_at, tier, votes_count FROM walk WHERE fired
)
SELECT CAST(timezone('America/Los_Angeles', polled_at) AS DATE) AS alert_day, tier,
       count(*) AS alerts, count(DISTINCT product_id) AS products
FROM fired GROUP BY ALL
