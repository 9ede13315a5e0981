-- Pairs of companies with at least two kept people in common, by joining every company with every other.
WITH bodies AS (
    SELECT startup_id, max(body) AS body FROM startup_roles GROUP BY startup_id
), roles AS (
    SELECT startup_id, unnest(CAST(json_extract(body, '$.startup_roles') AS JSON[])) AS r
    FROM bodies WHERE json_valid(body)
), people AS (
    SELECT DISTINCT startup_id, TRY_CAST(r->>'$.user.id' AS BIGINT) AS user_id
    FROM roles
    WHERE r->>'$.role' IN ('founder', 'advisor', 'board_member', 'past_investor')
      AND TRY_CAST(r->>'$.id' AS BIGINT) <> 0 AND TRY_CAST(r->>'$.user.id' AS BIGINT) <> 0
)
SELECT a.startup_id AS company_a, b.startup_id AS company_b, count(*) AS shared
FROM people a JOIN people b ON a.user_id = b.user_id AND a.startup_id < b.startup_id
GROUP BY ALL HAVING count(*) >= 2
