-- Every value of every landed JSON body, walked from the top; copies of a row count once.
WITH RECURSIVE landed AS (
    SELECT 'post_polls' AS table_name, min(body) AS body FROM post_polls GROUP BY poll_seq
    UNION ALL SELECT 'search_results', body FROM search_results
    UNION ALL SELECT 'slug_lookups', body FROM slug_lookups
    UNION ALL SELECT 'startups', body FROM startups
    UNION ALL SELECT 'startup_roles', min(body) FROM startup_roles GROUP BY startup_id
    UNION ALL SELECT 'profiles', body FROM profiles
),
numbered AS (
    SELECT table_name, row_number() OVER () AS id, body FROM landed WHERE json_valid(body)
),
found AS (
    SELECT table_name, id, '$' AS path, CAST(body AS JSON) AS value FROM numbered
    UNION ALL
    SELECT table_name, id, path || inner_value.step, inner_value.value
    FROM (
        SELECT table_name, id, path, unnest(CASE json_type(value)
            WHEN 'OBJECT' THEN list_transform(map_entries(CAST(value AS MAP(VARCHAR, JSON))),
                                              lambda e: {'step': '.' || e.key, 'value': e.value})
            WHEN 'ARRAY' THEN list_transform(CAST(value AS JSON[]), lambda v: {'step': '[]', 'value': v})
        END) AS inner_value
        FROM found
    )
),
kinds AS (
    SELECT table_name, id, path, CASE coalesce(json_type(value), 'NULL')
        WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
        WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind
    FROM found
)
SELECT table_name, path, kind, count(*) AS occurrences, count(DISTINCT id) AS bodies
FROM kinds
GROUP BY table_name, path, kind
