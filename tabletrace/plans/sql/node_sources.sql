-- The scanned columns behind every node, verbatim and in the form that compares across plans.
-- uses: derived_from, scanned_columns
SELECT DISTINCT plan_id, start, name AS source_column, path AS source_dataset,
       regexp_replace(path, '/$', '') AS dataset, lower(name) AS column_name
FROM derived_from JOIN scanned_columns USING (plan_id, node)
