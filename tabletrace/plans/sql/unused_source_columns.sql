-- Columns that are scanned but that no run writes, filters, joins or groups on.
-- uses: readable_runs, scanned_columns, written_sources, condition_lineage
WITH scanned AS (
    SELECT regexp_replace(path, '/$', '') AS dataset, lower(name) AS column_name,
           count(DISTINCT plan_id) AS n_runs, max(ts) AS last_read
    FROM scanned_columns JOIN readable_runs USING (plan_id)
    WHERE path IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2
), used AS (
    SELECT dataset, column_name FROM written_sources
    UNION SELECT regexp_replace(source_dataset, '/$', ''), lower(source_column) FROM condition_lineage
)
SELECT * FROM scanned ANTI JOIN used USING (dataset, column_name)
