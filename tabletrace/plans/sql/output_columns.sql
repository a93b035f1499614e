-- The attributes that each write takes from the step below it.
-- uses: written_columns
SELECT plan_id, pos, attr_id, output_source AS target_dataset FROM written_columns WHERE NOT is_scan
