-- How much each written column changes on its way from the scans.
-- uses: written_columns, derived_from, output_pairs, calls, scanned_columns
SELECT w.plan_id, w.pos, w.name AS target_column,
       CASE WHEN bool_or(p.op_name = 'Aggregate' AND p.input LIKE 'e%') THEN 'aggregated'
            WHEN count(s.node) = 0 THEN 'sourceless'
            WHEN bool_or(c.node IS NOT NULL AND call_name IS DISTINCT FROM 'alias') THEN 'computed'
            WHEN bool_or(s.node IS NOT NULL AND s.name IS DISTINCT FROM w.name) THEN 'renamed'
            ELSE 'copied' END AS derivation
FROM written_columns w
LEFT JOIN derived_from d ON d.plan_id = w.plan_id AND d.start = 'a' || w.attr_id
LEFT JOIN output_pairs p ON p.plan_id = d.plan_id AND p.node = d.node
LEFT JOIN calls c ON c.plan_id = d.plan_id AND c.node = d.node
LEFT JOIN scanned_columns s ON s.plan_id = d.plan_id AND s.node = d.node
GROUP BY w.plan_id, w.pos, w.name
