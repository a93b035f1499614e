-- Which datasets feed which.
-- uses: run_inputs
SELECT input AS source_dataset, dataset AS target_dataset, count(*) AS n_runs,
       min(ts) AS first_ts, max(ts) AS last_ts, bool_or(is_current) AS is_current
FROM run_inputs GROUP BY ALL
