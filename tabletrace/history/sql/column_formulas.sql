-- The formula of each current column, expanded from the top into an ordered list of pieces.
-- A piece is a node, or text with the prefix 't'.
-- uses: readable_runs, ordered_runs, written_columns, output_pairs, calls, attributes
WITH RECURSIVE constants AS (
    SELECT plan_id, unnest(json_extract(doc, '$.expressions.constants[*]')) AS entry FROM readable_runs
), candidates AS (
    SELECT plan_id, node, [0, op_no, pos] AS priority, [input] AS pieces
    FROM output_pairs WHERE input IS DISTINCT FROM node
    UNION ALL
    SELECT plan_id, 'a' || attr_id, [1], ['t' || name] FROM attributes
    UNION ALL
    SELECT plan_id, 'e' || (entry ->> 'id'), [1], ['t''' || (entry ->> 'value') || ''''] FROM constants
    UNION ALL
    SELECT plan_id, node, [0],
           CASE WHEN call_name = 'alias' AND len(arguments) = 1 THEN arguments
                ELSE ['t' || call_name, 't('] || flatten([['t,', a] FOR a IN arguments])[2:] || ['t)'] END
    FROM calls
), rules AS (
    SELECT plan_id, node, first(pieces ORDER BY priority) AS pieces FROM candidates GROUP BY ALL
), expansion AS (
    SELECT plan_id, dataset, pos, name, 'a' || attr_id AS node, []::BIGINT[] AS place, []::VARCHAR[] AS passed
    FROM written_columns JOIN ordered_runs USING (plan_id) WHERE is_current
    UNION ALL
    SELECT plan_id, dataset, pos, name, unnest(pieces), list_append(place, generate_subscripts(pieces, 1)),
           list_append(passed, node)
    FROM expansion JOIN rules USING (plan_id, node) WHERE NOT list_contains(passed, node)
)
SELECT dataset, pos, name AS target_column,
       CASE WHEN NOT coalesce(bool_or(list_contains(passed, node)), false) THEN
           string_agg(CASE WHEN node LIKE 't%' THEN node[2:] ELSE '?' END, '' ORDER BY place)
               FILTER (pieces IS NULL) END AS formula
FROM expansion LEFT JOIN rules USING (plan_id, node) GROUP BY dataset, pos, name
