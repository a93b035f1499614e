-- Each dataset's score, as the sum of what reaches it in each of 200 steps.
-- uses: run_inputs, dataset_catalog
WITH RECURSIVE supplies AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS n_suppliers
    FROM (SELECT DISTINCT input, dataset FROM run_inputs WHERE input <> dataset)
), flows AS (
    SELECT dataset, 0.15::DOUBLE AS amount, 0 AS step FROM dataset_catalog
    UNION ALL
    SELECT input, sum(0.85 * amount / n_suppliers), step + 1
    FROM flows JOIN supplies USING (dataset) WHERE step < 200 GROUP BY input, step
)
SELECT dataset, (SELECT count(*) FROM supplies WHERE input = flows.dataset) AS n_dependents, sum(amount) AS score
FROM flows GROUP BY dataset
