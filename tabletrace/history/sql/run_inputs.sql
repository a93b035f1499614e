-- Every readable run with each of its distinct inputs.
-- uses: ordered_runs, operations
SELECT DISTINCT ordered_runs.*, regexp_replace(path, '/$', '') AS input
FROM ordered_runs JOIN (SELECT plan_id, unnest(paths) AS path FROM operations WHERE is_scan) USING (plan_id)
WHERE path IS NOT NULL
