-- The functions of every plan. A node is an attribute or expression id with a prefix.
-- uses: readable_runs
SELECT plan_id, call ->> 'id' AS expr_id, 'e' || expr_id AS node, call ->> 'name' AS call_name,
       [coalesce('a' || (ref ->> '__attrId'), 'e' || (ref ->> '__exprId'))
        FOR ref IN json_extract(call, '$.childRefs[*]')] AS arguments
FROM (SELECT plan_id, unnest(json_extract(doc, '$.expressions.functions[*]')) AS call FROM readable_runs)
