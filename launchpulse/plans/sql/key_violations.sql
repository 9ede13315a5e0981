-- NULL and repeated keys and orphaned references of the landed tables.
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
SELECT 'post_polls' AS table_name, 'poll_seq' AS column_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS n FROM post_polls WHERE poll_seq IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'startups' AS table_name, 'startup_id' AS column_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS n FROM startups WHERE startup_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'startup_roles' AS table_name, 'startup_id' AS column_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS n FROM startup_roles WHERE startup_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'profiles' AS table_name, 'user_id' AS column_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS n FROM profiles WHERE user_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'short_links' AS table_name, 'redirect_url' AS column_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS n FROM short_links WHERE redirect_url IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'slug_lookups' AS table_name, 'slug' AS column_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS n FROM slug_lookups WHERE slug IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'search_results' AS table_name, 'query' AS column_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS n FROM search_results WHERE query IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'notifications' AS table_name, 'product_id' AS column_name, 'null_key' AS kind, CAST(NULL AS VARCHAR) AS key_value, count(*) AS n FROM notifications WHERE product_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'post_polls', 'poll_seq', 'duplicate_key', CAST(poll_seq AS VARCHAR), count(*) FROM post_polls WHERE poll_seq IS NOT NULL GROUP BY poll_seq HAVING count(*) > 1
UNION ALL
SELECT 'startup_roles', 'startup_id', 'duplicate_key', CAST(startup_id AS VARCHAR), count(*) FROM startup_roles WHERE startup_id IS NOT NULL GROUP BY startup_id HAVING count(*) > 1
UNION ALL
SELECT 'short_links', 'redirect_url', 'duplicate_key', CAST(redirect_url AS VARCHAR), count(*) FROM short_links WHERE redirect_url IS NOT NULL GROUP BY redirect_url HAVING count(*) > 1
UNION ALL
SELECT 'startups', 'startup_id', 'duplicate_key', CAST(startup_id AS VARCHAR), count(*) FROM startups WHERE startup_id IS NOT NULL GROUP BY startup_id HAVING count(*) > 1
UNION ALL
SELECT 'profiles', 'user_id', 'duplicate_key', CAST(user_id AS VARCHAR), count(*) FROM profiles WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'slug_lookups', 'slug', 'duplicate_key', CAST(slug AS VARCHAR), count(*) FROM slug_lookups WHERE slug IS NOT NULL GROUP BY slug HAVING count(*) > 1
UNION ALL
SELECT 'search_results', 'query', 'duplicate_key', CAST(query AS VARCHAR), count(*) FROM search_results WHERE query IS NOT NULL GROUP BY query HAVING count(*) > 1
UNION ALL
SELECT 'notifications', 'product_id', 'orphan', CAST(product_id AS VARCHAR), count(*) FROM notifications WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM posts) GROUP BY product_id
UNION ALL
SELECT 'startup_roles', 'startup_id', 'orphan', CAST(startup_id AS VARCHAR), count(*) FROM startup_roles WHERE startup_id IS NOT NULL AND startup_id NOT IN (SELECT startup_id FROM startups WHERE startup_id IS NOT NULL) GROUP BY startup_id
