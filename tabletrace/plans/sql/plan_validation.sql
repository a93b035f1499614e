-- The structural defects of every plan.
-- uses: readable_runs, operations, attributes, written_columns, upstream_operations
WITH RECURSIVE children AS (
    SELECT plan_id, op_id AS parent_id, unnest(child_ids) AS op_id FROM operations
    UNION
    SELECT plan_id, NULL, unnest(json_extract_string(doc, '$.operations.write.childIds[*]')) FROM readable_runs
), below AS (
    SELECT * FROM children
    UNION
    SELECT b.plan_id, b.parent_id, c.op_id
    FROM below b JOIN children c ON c.plan_id = b.plan_id AND c.parent_id = b.op_id
), output_ids AS (
    SELECT plan_id, unnest(outputs) AS attr_id FROM operations
)
SELECT plan_id, 'unreadable' AS defect FROM plan_runs ANTI JOIN readable_runs USING (plan_id)
UNION SELECT plan_id, 'no_written_columns' FROM readable_runs ANTI JOIN written_columns USING (plan_id)
UNION SELECT plan_id, 'unknown_child' FROM children ANTI JOIN operations USING (plan_id, op_id)
UNION SELECT plan_id, 'unreachable_operation' FROM operations ANTI JOIN upstream_operations USING (plan_id, op_id)
UNION SELECT plan_id, 'operation_loop' FROM below WHERE parent_id = op_id
UNION SELECT plan_id, 'unknown_attribute' FROM output_ids ANTI JOIN attributes USING (plan_id, attr_id)
UNION SELECT plan_id, 'repeated_attribute' FROM attributes WHERE n_entries > 1
UNION SELECT plan_id, 'scan_without_path' FROM operations WHERE is_scan AND len(paths) = 0
UNION SELECT plan_id, 'unequal_lists' FROM operations WHERE len(refs) <> len(outputs)
