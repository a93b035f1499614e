-- One unquoted line per written column.
-- uses: column_lineage
SELECT plan_id, pos,
       concat_ws(',', coalesce(source_column, '-1'), coalesce(source_dataset, '-1'),
                 coalesce(target_column, '-1'), target_dataset) AS line
FROM column_lineage
