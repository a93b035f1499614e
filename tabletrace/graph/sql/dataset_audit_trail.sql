-- The runs behind each dataset's present content, breadth first.
-- uses: ordered_runs, run_input_provenance
WITH RECURSIVE trail(dataset, plan_id, hops) USING KEY (dataset, plan_id) AS (
    SELECT dataset, plan_id, 0 FROM ordered_runs WHERE is_current
    UNION ALL
    SELECT DISTINCT t.dataset, p.writer_plan_id, t.hops + 1
    FROM trail t JOIN run_input_provenance p USING (plan_id)
    ANTI JOIN recurring.trail seen ON seen.dataset = t.dataset AND seen.plan_id = p.writer_plan_id
    WHERE p.writer_plan_id IS NOT NULL
)
SELECT t.dataset, plan_id, r.dataset AS run_dataset, r.ts, hops, NOT is_current AS is_overwritten
FROM trail t JOIN ordered_runs r USING (plan_id)
