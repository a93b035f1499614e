-- The datasets that reach themselves, grouped with those that they reach and that reach them.
-- uses: run_inputs
WITH RECURSIVE edges AS (
    SELECT DISTINCT input, dataset FROM run_inputs
), reach AS (
    SELECT * FROM edges
    UNION
    SELECT r.input, e.dataset FROM reach r JOIN edges e ON e.input = r.dataset
)
SELECT there.input AS dataset, min(there.dataset) AS cycle_id, count(*) AS cycle_size
FROM reach there JOIN reach back ON back.input = there.dataset AND back.dataset = there.input
GROUP BY there.input
