-- The nodes that reachable operations filter, join or group on.
-- uses: reachable_operations
WITH listed AS (
    SELECT plan_id, lower(op_name) AS used_for, params -> 'condition' AS ref
    FROM reachable_operations WHERE op_name IN ('Filter', 'Join')
    UNION ALL
    SELECT plan_id, 'group', unnest(json_extract(params, '$.groupingExpressions[*]'))
    FROM reachable_operations WHERE op_name = 'Aggregate'
)
SELECT plan_id, used_for, coalesce('a' || (ref ->> '__attrId'), 'e' || (ref ->> '__exprId')) AS start
FROM listed
