-- The origins of every column, going by current runs.
-- uses: ordered_runs, column_links
WITH RECURSIVE edges AS (
    SELECT [source_dataset, source_column] AS source, [dataset, target_column] AS target
    FROM column_links JOIN ordered_runs USING (plan_id, dataset) WHERE is_current
), walk(origin, node, hops) USING KEY (origin, node) AS (
    SELECT source, target, 1 FROM edges e ANTI JOIN edges fed ON fed.target = e.source
    UNION ALL
    SELECT DISTINCT w.origin, e.target, w.hops + 1
    FROM walk w JOIN edges e ON e.source = w.node
    ANTI JOIN recurring.walk seen ON seen.origin = w.origin AND seen.node = e.target
)
SELECT node[1] AS dataset, node[2] AS column_name, origin[1] AS origin_dataset, origin[2] AS origin_column, hops
FROM walk
