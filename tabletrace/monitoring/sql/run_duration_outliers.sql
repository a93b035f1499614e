-- Runs that took over three times the median of their dataset.
-- uses: run_outcomes, readable_runs
SELECT plan_id, dataset, duration_ns, median(duration_ns::DOUBLE) OVER peers AS median_ns,
       duration_ns / median_ns AS ratio
FROM run_outcomes JOIN readable_runs USING (plan_id) WHERE duration_ns IS NOT NULL
WINDOW peers AS (PARTITION BY dataset)
QUALIFY count(*) OVER peers >= 5 AND duration_ns > 3 * median_ns
