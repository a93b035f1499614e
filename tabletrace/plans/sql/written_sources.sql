-- The distinct source columns that each run writes from, in the form that compares across plans.
-- uses: column_lineage_full
SELECT DISTINCT plan_id, regexp_replace(source_dataset, '/$', '') AS dataset, lower(source_column) AS column_name
FROM column_lineage_full WHERE source_column IS NOT NULL AND source_dataset IS NOT NULL
