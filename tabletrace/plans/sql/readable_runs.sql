-- Each run with a readable plan, once.
WITH parsed AS (
    SELECT DISTINCT ON (plan_id) plan_id, app_name, application_id, ts,
           (CASE WHEN json_valid(plan_json) THEN plan_json END)::JSON AS doc
    FROM plan_runs
)
SELECT *, doc ->> '$.operations.write.outputSource' AS output_source,
       regexp_replace(output_source, '/$', '') AS dataset
FROM parsed WHERE output_source IS NOT NULL
