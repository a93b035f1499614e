-- The operations that a write depends on.
-- uses: operations, upstream_operations
SELECT * FROM operations SEMI JOIN upstream_operations USING (plan_id, op_id)
