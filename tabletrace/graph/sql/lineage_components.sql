-- The connected groups of datasets: the least name is passed on until nothing changes.
-- uses: run_inputs, dataset_catalog
WITH RECURSIVE edges AS (
    SELECT input AS a, dataset AS b FROM run_inputs UNION SELECT dataset, input FROM run_inputs
), named(dataset, component_id) USING KEY (dataset) AS (
    SELECT dataset, dataset FROM dataset_catalog
    UNION ALL
    SELECT e.b, min(n.component_id)
    FROM named n JOIN edges e ON e.a = n.dataset JOIN recurring.named seen ON seen.dataset = e.b
    WHERE n.component_id < seen.component_id GROUP BY e.b
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM named
