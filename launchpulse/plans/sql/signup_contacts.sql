-- Trimmed, lower-cased, valid signup addresses and how many entries clean to each.
WITH pieces AS (
    SELECT lower(regexp_replace(unnest(string_split(email, ';')), '^\s+|\s+$', '', 'g')) AS email
    FROM signups WHERE email IS NOT NULL
)
SELECT email, count(*) AS occurrences FROM pieces
WHERE regexp_full_match(email, '[^@]+@[^@\s]*\.[^@\s]*')
  AND NOT starts_with(split_part(email, '@', 2), '.')
  AND NOT ends_with(email, '.')
GROUP BY email
