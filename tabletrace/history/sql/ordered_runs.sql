-- The readable runs, numbered within their dataset.
-- uses: readable_runs
SELECT plan_id, app_name, application_id, ts, dataset,
       row_number() OVER writes AS run_no, lead(plan_id) OVER writes IS NULL AS is_current
FROM readable_runs WINDOW writes AS (PARTITION BY dataset ORDER BY ts, plan_id)
