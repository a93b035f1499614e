-- The event that each dataset's sidecar holds.
-- uses: plan_event_pairing
WITH sent AS (
    SELECT DISTINCT application_id, seq, sent_at,
           (CASE WHEN json_valid(payload_json) THEN payload_json END) ->> '$.operations.write.outputSource' AS target
    FROM recorder_messages
)
SELECT regexp_replace(p.target, '/$', '') || '/_lineage/lineage.json' AS sidecar_path,
       v.application_id, v.seq, v.plan_id
FROM plan_event_pairing v
JOIN sent e ON e.application_id = v.application_id AND e.seq = v.seq
JOIN sent p ON p.application_id = v.application_id AND p.seq = v.plan_seq
WHERE verdict = 'paired' AND NOT list_contains(string_split(p.target, '/'), '..')
QUALIFY row_number() OVER (
    PARTITION BY sidecar_path ORDER BY e.sent_at DESC, v.seq DESC, v.application_id DESC) = 1
