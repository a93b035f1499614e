-- Writes that replaced the output of a different job.
-- uses: ordered_runs, run_inputs
SELECT w.dataset, w.plan_id, w.app_name, lost.plan_id AS lost_plan_id, lost.app_name AS lost_app_name,
       (epoch_us(w.ts) - epoch_us(lost.ts)) // 1000 AS survived_ms,
       EXISTS (FROM run_inputs r WHERE r.input = w.dataset AND r.ts > lost.ts AND r.ts <= w.ts) AS was_read
FROM ordered_runs w JOIN ordered_runs lost ON lost.dataset = w.dataset AND lost.run_no = w.run_no - 1
WHERE w.app_name <> lost.app_name
