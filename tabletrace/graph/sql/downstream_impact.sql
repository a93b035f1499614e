-- All datasets that each dataset reaches through current runs.
-- uses: run_inputs
WITH RECURSIVE edges AS (
    SELECT input, dataset FROM run_inputs WHERE is_current
), walk(source_dataset, affected_dataset, hops) USING KEY (source_dataset, affected_dataset) AS (
    SELECT input, dataset, 1 FROM edges
    UNION ALL
    SELECT DISTINCT w.source_dataset, e.dataset, w.hops + 1
    FROM walk w JOIN edges e ON e.input = w.affected_dataset
    ANTI JOIN recurring.walk seen ON seen.source_dataset = w.source_dataset AND seen.affected_dataset = e.dataset
)
SELECT * FROM walk WHERE source_dataset <> affected_dataset
