-- How many runs and jobs join on each pair of source columns.
-- uses: readable_runs, conditions, calls, node_sources
WITH RECURSIVE inside AS (
    SELECT plan_id, start AS node FROM conditions WHERE used_for = 'join'
    UNION
    SELECT plan_id, unnest(arguments) FROM inside JOIN calls USING (plan_id, node)
), known AS (
    SELECT plan_id, start, [dataset, column_name] AS side
    FROM node_sources WHERE dataset IS NOT NULL AND column_name IS NOT NULL
), pairs AS (
    SELECT calls.plan_id, least(one.side, other.side) AS a, greatest(one.side, other.side) AS b
    FROM calls SEMI JOIN inside USING (plan_id, node)
    JOIN known one ON one.plan_id = calls.plan_id AND one.start = arguments[1]
    JOIN known other ON other.plan_id = calls.plan_id AND other.start = arguments[2]
    WHERE call_name = 'equalto' AND len(arguments) = 2
)
SELECT a[1] AS dataset_a, a[2] AS column_a, b[1] AS dataset_b, b[2] AS column_b,
       count(DISTINCT plan_id) AS n_runs, count(DISTINCT app_name) AS n_jobs
FROM pairs JOIN readable_runs USING (plan_id) GROUP BY ALL
