-- Landed redirect responses counted by what their location yields.
WITH parts AS (
    SELECT location,
           regexp_extract(location, '^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)', 1) AS authority
    FROM redirects
), hosts AS (
    SELECT *, regexp_replace(authority, '^.*@', '') AS host_port FROM parts
), classified AS (
    SELECT *, lower(regexp_replace(host_port, ':[0-9]+$', '')) AS host FROM hosts
)
SELECT CASE WHEN location IS NULL THEN 'null'
            WHEN regexp_matches(location, '^\s*$') THEN 'empty'
            WHEN NOT regexp_matches(location, '^[A-Za-z][A-Za-z0-9+.\-]*://') THEN 'relative'
            WHEN strpos(authority, '@') > 0 THEN 'credentials'
            WHEN regexp_matches(host_port, ':[0-9]+$') THEN 'port'
            WHEN len(string_split(host, '.')) >= 3 AND string_split(host, '.')[1] <> 'www' THEN 'subdomain'
            ELSE 'plain' END AS outcome,
       count(*) AS n
FROM classified GROUP BY ALL
