-- The distinct links of each run between named columns, in the form that compares across plans.
-- uses: column_lineage_full
SELECT DISTINCT plan_id, regexp_replace(target_dataset, '/$', '') AS dataset,
       lower(l.target_column) AS target_column,
       regexp_replace(l.source_dataset, '/$', '') AS source_dataset, lower(l.source_column) AS source_column
FROM column_lineage_full l
WHERE l.source_column IS NOT NULL AND l.source_dataset IS NOT NULL AND l.target_column IS NOT NULL
