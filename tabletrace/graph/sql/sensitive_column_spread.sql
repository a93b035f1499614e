-- Every column that an outside column with personal data ever led to.
-- uses: readable_runs, column_links
WITH RECURSIVE edges AS (
    SELECT DISTINCT [source_dataset, source_column] AS source, [dataset, target_column] AS target FROM column_links
), walk(origin, node, hops) USING KEY (origin, node) AS (
    SELECT source, target, 1 FROM edges
    WHERE source[2] IN ('name', 'gender', 'salary') AND source[1] NOT IN (SELECT dataset FROM readable_runs)
    UNION ALL
    SELECT DISTINCT w.origin, e.target, w.hops + 1
    FROM walk w JOIN edges e ON e.source = w.node
    ANTI JOIN recurring.walk seen ON seen.origin = w.origin AND seen.node = e.target
)
SELECT node[1] AS dataset, node[2] AS column_name, origin[2] AS tag, min(hops) AS hops, count(*) AS n_starts
FROM walk GROUP BY ALL
