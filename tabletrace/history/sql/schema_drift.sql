-- Columns added, removed or retyped from one write to the next.
-- uses: ordered_runs, written_schemas
WITH successions AS (
    SELECT w.dataset, w.plan_id, w.ts, earlier.plan_id AS earlier_id
    FROM ordered_runs w JOIN ordered_runs earlier ON earlier.dataset = w.dataset AND earlier.run_no = w.run_no - 1
), old_columns AS (
    SELECT s.plan_id, column_name, data_type FROM successions s JOIN written_schemas c ON c.plan_id = earlier_id
)
SELECT dataset, plan_id, ts, column_name,
       CASE WHEN o.plan_id IS NULL THEN 'added' WHEN n.plan_id IS NULL THEN 'removed' ELSE 'retyped' END
           AS change_kind,
       o.data_type AS old_type, n.data_type AS new_type
FROM old_columns o FULL JOIN written_schemas n USING (plan_id, column_name) JOIN successions USING (plan_id)
WHERE o.plan_id IS NULL OR n.plan_id IS NULL OR o.data_type IS DISTINCT FROM n.data_type
