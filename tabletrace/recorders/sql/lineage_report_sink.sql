-- The distinct lineage rows of all stored plans, with -1 for what is unknown.
-- uses: readable_runs=stored_plans, column_lineage
SELECT DISTINCT coalesce(document_id, '-1') AS plan_id,
       coalesce(source_column, '-1') AS source_column, coalesce(source_dataset, '-1') AS source_dataset,
       coalesce(target_column, '-1') AS target_column, target_dataset
FROM column_lineage JOIN readable_runs USING (plan_id)
