-- Runs, failures and rows written per day and job.
-- uses: run_outcomes, readable_runs
SELECT strftime(o.ts, '%Y%m%d') AS run_date, o.app_name, count(*) AS n_runs,
       count(DISTINCT o.application_id) AS n_launches, count(*) - count(dataset) AS n_unreadable,
       count(DISTINCT dataset) AS n_targets, count(*) FILTER (failed) AS n_failed,
       count(*) - count(failed) AS n_unconfirmed, coalesce(sum(rows_written), 0)::BIGINT AS rows_written
FROM run_outcomes o LEFT JOIN readable_runs USING (plan_id) GROUP BY 1, 2
