-- Every dataset with its role and use.
-- uses: ordered_runs, run_inputs
WITH writes AS (
    SELECT dataset, count(*) AS n, max(ts) AS last_written, max(plan_id) FILTER (is_current) AS current_plan_id
    FROM ordered_runs GROUP BY 1
), reads AS (
    SELECT input AS dataset, count(*) AS n, count(DISTINCT app_name) AS n_jobs, max(ts) AS last_read
    FROM run_inputs GROUP BY 1
)
SELECT dataset,
       CASE WHEN writes.n IS NULL THEN 'source' WHEN reads.n IS NULL THEN 'terminal' ELSE 'intermediate' END
           AS dataset_role,
       coalesce(writes.n, 0) AS n_writes, coalesce(reads.n, 0) AS n_reads,
       coalesce(n_jobs, 0) AS n_reader_jobs, last_written, last_read, current_plan_id
FROM writes FULL JOIN reads USING (dataset)
