-- Role texts as landed with counts and whether the exact filter keeps them.
WITH roles_one AS (
    SELECT DISTINCT ON (startup_id) startup_id, body FROM startup_roles
), roles AS (
    SELECT r.startup_id, CAST(e.key AS BIGINT) AS role_pos,
           CASE WHEN json_type(e.value->'id') IN ('UBIGINT', 'BIGINT') THEN CAST(e.value->>'id' AS BIGINT) END AS role_id,
           e.value->>'role' AS role,
           CASE WHEN json_type(e.value->'user'->'id') IN ('UBIGINT', 'BIGINT') THEN CAST(e.value->'user'->>'id' AS BIGINT) END AS user_id
    FROM roles_one r,
         json_each(CASE WHEN json_valid(r.body)
                         AND json_type(json_extract(r.body, '$.startup_roles')) = 'ARRAY'
                        THEN json_extract(r.body, '$.startup_roles') END) e
), kept AS (
    SELECT * FROM roles
    WHERE role IN ('founder', 'advisor', 'board_member', 'past_investor')
      AND role_id IS NOT NULL AND role_id <> 0 AND user_id IS NOT NULL AND user_id <> 0
), profiles_ok AS (
    SELECT user_id, body AS data, body->>'twitter_url' AS twitter_url,
           NULLIF(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
               body->>'twitter_url', 'https://', ''), 'http://', ''), 'www\.twitter\.example/', ''),
               'twitter\.example/', ''), '[?!/#]+', ''), '') AS handle
    FROM profiles
    WHERE json_type(body->'id') IN ('UBIGINT', 'BIGINT') AND CAST(body->>'id' AS BIGINT) <> 0
)
SELECT role, count(*) AS roles, count(DISTINCT startup_id) AS companies,
       coalesce(role IN ('founder', 'advisor', 'board_member', 'past_investor'), false) AS kept
FROM roles GROUP BY role
