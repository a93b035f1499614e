-- Whether each sidecar describes its folder's latest archived write.
-- uses: plan_log_scan
WITH sidecars AS (
    SELECT file_path, regexp_replace(file_path, '/_lineage/lineage\.json$', '') AS dataset,
           (CASE WHEN json_valid(file_text) THEN file_text END)::JSON AS content,
           regexp_replace(content ->> '$.executionPlan.operations.write.outputSource', '/$', '') AS described,
           epoch_ms(TRY_CAST(content ->> '$.executionEvent.timestamp' AS BIGINT)) AS event_ts
    FROM lineage_files WHERE ends_with(file_path, '/_lineage/lineage.json')
), archived AS (
    SELECT regexp_replace(target_dataset, '/$', '') AS dataset, max(run_ts) AS archived_ts
    FROM plan_log_scan WHERE shape = 'archive' GROUP BY 1
)
SELECT file_path, dataset, archived_ts,
       CASE WHEN described IS NULL THEN 'unreadable' WHEN described <> dataset THEN 'misplaced'
            WHEN archived_ts IS NULL OR event_ts IS NULL THEN 'unverified'
            WHEN archived_ts > event_ts THEN 'stale' ELSE 'current' END AS status
FROM sidecars LEFT JOIN archived USING (dataset)
