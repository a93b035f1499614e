-- The scans and other operations of every plan, numbered within their lists.
-- uses: readable_runs
WITH lists AS (
    SELECT plan_id, true AS is_scan, json_extract(doc, '$.operations.reads[*]') AS ops FROM readable_runs
    UNION ALL
    SELECT plan_id, false, json_extract(doc, '$.operations.other[*]') FROM readable_runs
)
SELECT plan_id, is_scan, op_no, op ->> 'id' AS op_id,
       CASE WHEN NOT is_scan THEN op ->> 'name' END AS op_name,
       CASE WHEN is_scan THEN [] ELSE json_extract_string(op, '$.childIds[*]') END AS child_ids,
       json_extract_string(op, '$.output[*]') AS outputs,
       json_extract_string(op, '$.inputSources[*]') AS paths,
       op -> 'params' AS params,
       CASE op_name WHEN 'Project' THEN json_extract(op, '$.params.projectList[*]')
                    WHEN 'Aggregate' THEN json_extract(op, '$.params.aggregateExpressions[*]') END AS refs
FROM (SELECT plan_id, is_scan, generate_subscripts(ops, 1) AS op_no, unnest(ops) AS op FROM lists)
