-- Each output of a reachable projection or aggregate with the reference at the same position.
-- uses: reachable_operations
SELECT plan_id, op_id, op_no, op_name, (n - 1)::INT AS pos, outputs[n] AS target_attr_id,
       refs[n] ->> '__attrId' AS ref_attr_id, refs[n] ->> '__exprId' AS expr_id,
       'a' || target_attr_id AS node, coalesce('a' || ref_attr_id, 'e' || expr_id) AS input
FROM (SELECT *, unnest(range(1, least(len(refs), len(outputs)) + 1)) AS n
      FROM reachable_operations WHERE refs IS NOT NULL)
