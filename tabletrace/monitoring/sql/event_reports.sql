-- What each distinct event reports; all null if its payload is not a JSON object.
WITH parsed AS (
    SELECT DISTINCT application_id, seq, plan_id,
           (CASE WHEN json_valid(payload_json) THEN payload_json END)::JSON AS report
    FROM recorder_messages WHERE kind = 'event'
)
SELECT application_id, seq, plan_id,
       CASE WHEN json_type(report) = 'OBJECT' THEN (report ->> 'error') IS NOT NULL END AS failed,
       nullif(greatest(TRY_CAST(report ->> 'durationNs' AS BIGINT), 0), 0) AS duration_ns,
       TRY_CAST(report ->> '$.extra.writeMetrics.numOutputRows' AS BIGINT) AS rows_written
FROM parsed
