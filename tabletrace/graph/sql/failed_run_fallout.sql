-- Failed runs and all runs that built on them, each with its nearest failure.
-- uses: ordered_runs, run_input_provenance, run_outcomes
WITH RECURSIVE dependencies AS (
    SELECT writer_plan_id, plan_id FROM run_input_provenance JOIN ordered_runs USING (plan_id)
    WHERE input_dataset <> dataset
), damage AS (
    SELECT plan_id, 0 AS hops, plan_id AS cause FROM run_outcomes WHERE failed
    UNION
    SELECT d.plan_id, hops + 1, cause FROM damage JOIN dependencies d ON writer_plan_id = damage.plan_id
)
SELECT plan_id, dataset, hops, cause AS failed_plan_id, is_current
FROM damage JOIN ordered_runs USING (plan_id)
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY hops, cause) = 1
