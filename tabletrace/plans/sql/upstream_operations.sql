-- The least distance of every reachable operation from its write.
-- uses: readable_runs, operations
WITH RECURSIVE sized AS (
    SELECT plan_id, op_id, child_ids, count(*) OVER (PARTITION BY plan_id) AS n_operations FROM operations
), walk AS (
    SELECT plan_id, unnest(json_extract_string(doc, '$.operations.write.childIds[*]')) AS op_id, 1 AS depth
    FROM readable_runs
    UNION
    SELECT plan_id, unnest(child_ids), depth + 1
    FROM walk JOIN sized USING (plan_id, op_id) WHERE depth <= n_operations
)
SELECT plan_id, op_id, min(depth) AS depth FROM walk WHERE op_id IS NOT NULL GROUP BY ALL
