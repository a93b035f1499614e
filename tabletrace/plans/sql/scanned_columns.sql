-- Every output of every scan with each of the scan's paths, or with null if it has none.
-- uses: operations, attributes
WITH listed AS (
    SELECT plan_id, op_no, paths, generate_subscripts(outputs, 1) AS pos, unnest(outputs) AS attr_id
    FROM operations WHERE is_scan
)
SELECT plan_id, op_no, pos, attr_id, 'a' || attr_id AS node, name, data_type, paths[1] AS first_path,
       unnest(CASE WHEN len(paths) > 0 THEN paths ELSE [NULL] END) AS path
FROM listed LEFT JOIN attributes USING (plan_id, attr_id)
