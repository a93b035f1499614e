-- The source of each written column, following renames one at a time.
-- uses: projection_edges, written_columns, source_columns, operations, attributes
WITH RECURSIVE renames AS (
    SELECT plan_id, target_attr_id AS attr_id, first(source_attr_id ORDER BY op_no, pos) AS earlier
    FROM projection_edges JOIN operations USING (plan_id, op_id)
    WHERE source_attr_id IS DISTINCT FROM target_attr_id GROUP BY ALL
), walk AS (
    SELECT plan_id, pos, attr_id, []::VARCHAR[] AS passed FROM written_columns
    UNION ALL
    SELECT plan_id, pos, earlier, list_append(passed, attr_id)
    FROM walk JOIN renames USING (plan_id, attr_id) WHERE NOT list_contains(passed, attr_id)
), origins AS (
    SELECT plan_id, pos, name, source_dataset
    FROM walk ANTI JOIN renames USING (plan_id, attr_id)
    LEFT JOIN attributes USING (plan_id, attr_id)
    LEFT JOIN source_columns USING (plan_id, attr_id)
), projected AS (
    SELECT DISTINCT plan_id, target_attr_id AS attr_id, true AS is_projected FROM projection_edges
)
SELECT plan_id, pos, origins.name AS source_column,
       CASE WHEN is_projected THEN source_dataset END AS source_dataset,
       w.name AS target_column, output_source AS target_dataset
FROM written_columns w LEFT JOIN origins USING (plan_id, pos) LEFT JOIN projected USING (plan_id, attr_id)
WHERE NOT is_scan
