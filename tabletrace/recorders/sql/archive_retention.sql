-- Whether each run is recent, still current, or expired after 30 days.
-- uses: ordered_runs
SELECT DISTINCT plan_id, dataset,
       CASE WHEN plan_runs.ts >= (SELECT max(ts) - INTERVAL 30 DAY FROM plan_runs) THEN 'recent'
            WHEN is_current THEN 'current' ELSE 'expired' END AS verdict
FROM plan_runs LEFT JOIN ordered_runs USING (plan_id)
