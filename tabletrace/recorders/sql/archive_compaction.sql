-- The first copy of every archived run, and how many copies there are.
-- uses: plan_log_scan
SELECT plan_id, application_id, run_ts, strftime(run_ts, '%Y%m%d') AS run_date, application, target_dataset,
       file_path, count(*) OVER copies AS n_copies
FROM plan_log_scan WHERE shape = 'archive'
WINDOW copies AS (PARTITION BY plan_id, application_id, run_ts)
QUALIFY row_number() OVER (copies ORDER BY file_path, entry_no) = 1
