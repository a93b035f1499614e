-- The last attribute that each function takes directly.
-- uses: calls
SELECT plan_id, expr_id, [a[2:] FOR a IN arguments IF a LIKE 'a%'][-1] AS attr_id
FROM calls WHERE attr_id IS NOT NULL
