-- Columns that a run expected but that its input's writer left out or typed otherwise.
-- uses: scanned_columns, run_input_provenance, written_schemas
WITH expected AS (
    SELECT plan_id, regexp_replace(path, '/$', '') AS input_dataset, lower(name) AS column_name,
           first(data_type ORDER BY op_no, pos) AS read_type
    FROM scanned_columns WHERE name IS NOT NULL GROUP BY ALL
)
SELECT e.plan_id, e.input_dataset, e.column_name, writer_plan_id,
       CASE WHEN w.column_name IS NULL THEN 'missing' ELSE 'type_differs' END AS problem,
       read_type, w.data_type AS written_type
FROM expected e JOIN run_input_provenance USING (plan_id, input_dataset)
LEFT JOIN written_schemas w ON w.plan_id = writer_plan_id AND w.column_name = e.column_name
WHERE writer_plan_id IS NOT NULL AND (w.column_name IS NULL OR w.data_type IS DISTINCT FROM read_type)
