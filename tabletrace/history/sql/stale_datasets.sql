-- Datasets that are older than one of their inputs.
-- uses: ordered_runs, run_inputs
SELECT r.dataset, r.ts AS written_at, count(*) AS n_newer_inputs,
       first(r.input ORDER BY w.ts DESC, r.input) AS newest_input, max(w.ts) AS input_written_at
FROM run_inputs r JOIN ordered_runs w ON w.dataset = r.input
WHERE r.is_current AND w.is_current AND w.ts > r.ts GROUP BY ALL
