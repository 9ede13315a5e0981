-- Today's products whose tier is above their largest notified vote count.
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
), loc AS (
    SELECT DISTINCT ON (redirect_url) redirect_url, location
    FROM redirects ORDER BY redirect_url, fetched_at
), products AS (
    SELECT f.id, f.name, f.tagline, f.created_at, f.day, f.discussion_url, f.redirect_url,
           CASE WHEN regexp_matches(loc.location, '^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#@]*@)?([^/?#:]+)')
                THEN lower(regexp_extract(loc.location, '^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#@]*@)?([^/?#:]+)', 1) || '://' ||
                           regexp_extract(loc.location, '^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#@]*@)?([^/?#:]+)', 2))
           END AS product_url,
           f.votes_count, f.comments_count,
           loc.redirect_url IS NOT NULL AS url_attempted,
           loc.location
    FROM facts f LEFT JOIN loc ON loc.redirect_url = f.redirect_url
), high AS (
    SELECT product_id, max(num_votes) AS notified FROM notifications GROUP BY product_id
), report AS (
    SELECT p.id, p.name, p.votes_count, h.notified, CASE WHEN p.votes_count > 200 THEN 200 WHEN p.votes_count > 100 THEN 100 WHEN p.votes_count > 50 THEN 50 END AS tier
    FROM products p LEFT JOIN high h ON h.product_id = p.id
    WHERE p.created_at > TIMESTAMPTZ '2024-11-05 08:00:00+00'
)
SELECT id AS product_id, name, votes_count, tier FROM report
WHERE tier > coalesce(notified, 0)
