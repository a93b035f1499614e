-- The source columns that decide which rows a run writes.
-- uses: conditions, node_sources
SELECT DISTINCT plan_id, used_for, source_column, source_dataset
FROM conditions JOIN node_sources USING (plan_id, start)
