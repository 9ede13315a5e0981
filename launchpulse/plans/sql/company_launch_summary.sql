-- Per matched company: linked products, vote totals and milestones passed.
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
), items AS (
    SELECT s.query, CAST(e.key AS INT) AS rank, e.value->>'link' AS link
    FROM search_results s,
         json_each(CASE WHEN json_valid(s.body)
                         AND json_type(json_extract(s.body, '$.items')) = 'ARRAY'
                        THEN json_extract(s.body, '$.items') END) e
), slugged AS (
    SELECT query, rank,
           CASE WHEN strpos(link, 'https://angel.example/') > 0
                THEN substr(link, 1, strpos(link, 'https://angel.example/') - 1)
                     || substr(link, strpos(link, 'https://angel.example/') + 22)
                ELSE link END AS slug
    FROM items
), valid_links AS (
    SELECT * FROM slugged WHERE slug IS NOT NULL AND NOT regexp_matches(slug, '[/?]')
), first_link AS (
    SELECT DISTINCT ON (query) query, slug, rank FROM valid_links ORDER BY query, rank
), refs AS (
    SELECT slug, CASE WHEN json_type(body->'id') IN ('UBIGINT', 'BIGINT') THEN CAST(body->>'id' AS BIGINT) END AS entity_id
    FROM slug_lookups
), docs AS (
    SELECT startup_id,
           CASE WHEN json_type(body->'id') IN ('UBIGINT', 'BIGINT') THEN CAST(body->>'id' AS BIGINT) END AS doc_id,
           body->>'company_url' AS company_url, body AS data
    FROM startups
), decisions AS (
    SELECT o.product_url,
           CASE WHEN s.query IS NULL THEN 'search_pending'
                WHEN NOT coalesce(json_valid(s.body)
                                  AND json_type(json_extract(s.body, '$.items')) = 'ARRAY'
                                  AND json_array_length(json_extract(s.body, '$.items')) > 0, false) THEN 'no_results'
                WHEN f.slug IS NULL THEN 'no_profile_link'
                WHEN r.slug IS NULL THEN 'slug_pending'
                WHEN r.entity_id IS NULL OR r.entity_id = 0 THEN 'slug_not_found'
                WHEN d.startup_id IS NULL THEN 'company_pending'
                WHEN d.doc_id IS NULL OR d.doc_id = 0
                     OR NOT coalesce(regexp_matches(d.company_url, '^[A-Za-z][A-Za-z0-9+.\-]*://'), false) THEN 'bad_company'
                WHEN regexp_replace(o.product_url, '^(https?://)?(www\.)?', '')
                     = regexp_replace(lower(regexp_extract(d.company_url, '^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#@]*@)?([^/?#:]+)', 2)), '^www\.', '') THEN 'matched'
                ELSE 'domain_mismatch' END AS stage,
           r.entity_id, d.data
    FROM (SELECT DISTINCT product_url FROM products WHERE product_url IS NOT NULL) o
    LEFT JOIN search_results s ON s.query = o.product_url
    LEFT JOIN first_link f ON f.query = o.product_url
    LEFT JOIN refs r ON r.slug = f.slug
    LEFT JOIN docs d ON d.startup_id = r.entity_id
), stages AS (
    SELECT p.id AS product_id, p.product_url,
           CASE WHEN NOT p.url_attempted THEN 'url_pending'
                WHEN p.product_url IS NULL THEN 'no_url'
                ELSE d.stage END AS stage,
           CASE WHEN p.product_url IS NOT NULL AND d.stage = 'matched' THEN d.entity_id END AS al_company_id
    FROM products p LEFT JOIN decisions d ON d.product_url = p.product_url
), links AS (
    SELECT product_id, al_company_id FROM stages
    WHERE stage NOT IN ('url_pending', 'search_pending', 'slug_pending', 'company_pending')
)
SELECT l.al_company_id, count(DISTINCT l.product_id) AS products, sum(p.votes_count) AS total_votes,
       count(DISTINCT l.product_id) FILTER (WHERE p.votes_count > 50) AS over_50,
       count(DISTINCT l.product_id) FILTER (WHERE p.votes_count > 100) AS over_100,
       count(DISTINCT l.product_id) FILTER (WHERE p.votes_count > 200) AS over_200,
       min(p.created_at) AS first_launch
FROM links l JOIN products p ON p.id = l.product_id
WHERE l.al_company_id IS NOT NULL GROUP BY l.al_company_id
