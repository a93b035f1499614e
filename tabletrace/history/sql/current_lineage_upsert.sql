-- The full lineage of each dataset's current run.
-- uses: ordered_runs, column_lineage_full
SELECT dataset, plan_id, ts, pos, target_column, source_column, source_dataset
FROM ordered_runs JOIN column_lineage_full USING (plan_id) WHERE is_current
