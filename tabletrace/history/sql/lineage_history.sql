-- The unbroken series of runs that have each column link.
-- uses: ordered_runs, column_links
WITH linked AS (
    SELECT *, run_no - row_number() OVER (
        PARTITION BY dataset, target_column, source_dataset, source_column ORDER BY run_no) AS series
    FROM column_links JOIN ordered_runs USING (plan_id, dataset)
), periods AS (
    SELECT dataset, target_column, source_dataset, source_column, series,
           arg_min(plan_id, run_no) AS first_plan_id, min(ts) AS valid_from,
           count(*) AS n_runs, max(run_no) + 1 AS run_no
    FROM linked GROUP BY 1, 2, 3, 4, 5
)
SELECT dataset, target_column, source_dataset, source_column, first_plan_id, valid_from, ts AS valid_to, n_runs
FROM periods LEFT JOIN ordered_runs USING (dataset, run_no)
