-- Every run with the report of the first event that names it.
-- uses: event_reports
SELECT plan_id, app_name, application_id, ts, failed, duration_ns, rows_written
FROM plan_runs LEFT JOIN event_reports USING (application_id, plan_id)
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY seq) = 1
