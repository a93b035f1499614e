-- The stored archive entries followed by the newly recorded runs.
-- uses: plan_log_scan, readable_runs
WITH entries AS (
    SELECT 'stored' AS origin, plan_id, application_id, run_ts, modified_at AS logged_at, file_path AS tie, entry_no
    FROM plan_log_scan JOIN lineage_files USING (file_path) WHERE shape = 'archive'
    UNION ALL
    SELECT 'appended', plan_id, application_id, ts, arrived_at, plan_id, 0
    FROM plan_runs SEMI JOIN readable_runs USING (plan_id)
)
SELECT row_number() OVER (ORDER BY origin DESC, logged_at, tie, entry_no) AS log_pos,
       origin, plan_id, application_id, run_ts
FROM entries
