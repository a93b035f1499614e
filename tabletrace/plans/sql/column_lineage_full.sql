-- All sources of each written column.
-- uses: written_columns, node_sources
SELECT w.plan_id, pos, source_column, source_dataset, name AS target_column, output_source AS target_dataset
FROM written_columns w LEFT JOIN node_sources s ON s.plan_id = w.plan_id AND start = 'a' || attr_id
