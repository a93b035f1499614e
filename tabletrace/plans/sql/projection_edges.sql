-- Each step by which a projection turns one attribute into another.
-- uses: output_pairs, expression_inputs
SELECT plan_id, op_id, pos, coalesce(ref_attr_id, attr_id) AS source_attr_id, target_attr_id
FROM output_pairs LEFT JOIN expression_inputs USING (plan_id, expr_id) WHERE op_name = 'Project'
