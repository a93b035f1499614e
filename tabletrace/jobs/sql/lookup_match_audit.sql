-- The keys for which a lookup misses, multiplies rows or goes unused.
WITH facts AS (
    SELECT 'departments' AS lookup_name, dept_id::VARCHAR AS key_value, count(*) AS n
    FROM employees GROUP BY ALL
    UNION ALL
    SELECT 'domain_codes', domain_code, count(*) FROM page_views GROUP BY ALL
), lookups AS (
    SELECT 'departments' AS lookup_name, dept_id::VARCHAR AS key_value, count(*) AS n
    FROM departments WHERE dept_id IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'domain_codes', d_code, count(*) FROM domain_codes WHERE d_code IS NOT NULL GROUP BY ALL
)
SELECT lookup_name, key_value,
       CASE WHEN l.n IS NULL THEN 'unmatched' WHEN f.n IS NULL THEN 'unused' ELSE 'multiplied' END AS finding,
       coalesce(f.n, 0) AS fact_rows, coalesce(l.n, 0) AS lookup_rows
FROM facts f FULL JOIN lookups l USING (lookup_name, key_value)
WHERE f.n IS NULL OR l.n IS DISTINCT FROM 1
