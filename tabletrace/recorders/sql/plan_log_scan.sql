-- Every entry of the stored files with its shape.
WITH contents AS (
    SELECT file_path, (CASE WHEN json_valid(file_text) THEN file_text END)::JSON AS content,
           CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') ELSE [content] END AS entries
    FROM lineage_files
), listed AS (
    SELECT file_path, (generate_subscripts(entries, 1) - 1)::INT AS entry_no, unnest(entries) AS entry FROM contents
), shaped AS (
    SELECT *, CASE WHEN (entry ->> 'lineage') IS NOT NULL THEN 'archive'
                   WHEN (entry ->> 'executionPlan') IS NOT NULL THEN 'sidecar' ELSE 'snapshot' END AS found,
           CASE found WHEN 'archive' THEN entry -> 'lineage' WHEN 'sidecar' THEN entry -> 'executionPlan'
                      ELSE entry END AS doc,
           doc ->> '$.operations.write.outputSource' AS target_dataset,
           CASE WHEN target_dataset IS NULL THEN 'rejected' ELSE found END AS shape,
           CASE WHEN shape = 'archive' THEN entry END AS stamp
    FROM listed
)
SELECT file_path, entry_no, shape, CASE WHEN shape <> 'rejected' THEN doc ->> 'id' END AS plan_id,
       target_dataset, stamp ->> 'application' AS application, stamp ->> 'applicationId' AS application_id,
       try_strptime(split_part(stamp ->> 'timestamp', '.', 1), '%Y-%m-%d %H:%M:%S')
           + to_milliseconds(TRY_CAST(regexp_extract(stamp ->> 'timestamp', '\.(\d{1,3})$', 1) AS INT)) AS run_ts
FROM shaped
