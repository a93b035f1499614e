-- The last write before each read.
-- uses: ordered_runs, run_inputs
SELECT r.plan_id, r.input AS input_dataset, w.plan_id AS writer_plan_id,
       (epoch_us(r.ts) - epoch_us(w.ts)) // 1000 AS age_ms
FROM run_inputs r LEFT JOIN ordered_runs w ON w.dataset = r.input AND w.ts < r.ts
QUALIFY row_number() OVER (PARTITION BY r.plan_id, r.input ORDER BY w.run_no DESC) = 1
