-- The last plan message of each application.
SELECT application_id, seq, plan_id, payload_json AS plan_json
FROM recorder_messages WHERE kind = 'plan'
QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY seq DESC) = 1
