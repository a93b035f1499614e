-- The readable plans in stored files, each under a key of its own, shaped like readable runs.
-- uses: plan_log_scan
SELECT entry_no || ':' || file_path AS plan_id, e.plan_id AS document_id, target_dataset AS output_source,
       json_extract(file_text, concat(
           '$', CASE WHEN regexp_matches(file_text, '^\s*\[') THEN '[' || entry_no || ']' END,
           CASE shape WHEN 'archive' THEN '.lineage' WHEN 'sidecar' THEN '.executionPlan' END)) AS doc
FROM plan_log_scan e JOIN lineage_files USING (file_path) WHERE shape <> 'rejected'
