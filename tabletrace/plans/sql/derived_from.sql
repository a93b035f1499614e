-- Every node of a plan with every node that it derives from in zero or more steps.
-- uses: output_pairs, calls, reachable_operations, operations
WITH RECURSIVE branches AS (
    SELECT plan_id, outputs AS merged, unnest(child_ids) AS op_id
    FROM reachable_operations WHERE op_name = 'Union'
), steps AS (
    SELECT plan_id, node, input FROM output_pairs
    UNION SELECT plan_id, node, unnest(arguments) FROM calls
    UNION SELECT plan_id, 'a' || unnest(merged), 'a' || unnest(outputs)
          FROM branches JOIN operations USING (plan_id, op_id)
), nodes AS (
    SELECT plan_id, node FROM steps UNION SELECT plan_id, 'a' || unnest(outputs) FROM operations
), walk AS (
    SELECT plan_id, node AS start, node FROM nodes
    UNION
    SELECT plan_id, start, input FROM walk JOIN steps USING (plan_id, node)
)
SELECT * FROM walk
