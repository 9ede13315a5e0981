-- Company documents grouped by normalised web domain.
WITH docs AS (
    SELECT CASE WHEN json_type(body->'id') IN ('UBIGINT', 'BIGINT') THEN CAST(body->>'id' AS BIGINT) END AS doc_id,
           body->>'company_url' AS company_url
    FROM startups
), keyed AS (
    SELECT doc_id, NULLIF(regexp_replace(lower(regexp_extract(company_url, '^([A-Za-z][A-Za-z0-9+.\-]*)://(?:[^/?#@]*@)?([^/?#:]+)', 2)), '^www\.', ''), '') AS domain
    FROM docs
    WHERE doc_id IS NOT NULL AND doc_id <> 0
      AND regexp_matches(company_url, '^[A-Za-z][A-Za-z0-9+.\-]*://')
)
SELECT domain, count(DISTINCT doc_id) AS companies, min(doc_id) AS min_id
FROM keyed WHERE domain IS NOT NULL GROUP BY domain
