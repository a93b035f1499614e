-- The first path of the last scan that lists each attribute.
-- uses: scanned_columns
SELECT plan_id, attr_id, first(first_path ORDER BY op_no DESC) AS source_dataset
FROM scanned_columns WHERE attr_id IS NOT NULL GROUP BY ALL
