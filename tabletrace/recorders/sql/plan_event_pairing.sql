-- The verdict on every event, from the plan before it and the first event that names that plan.
WITH calls AS (
    SELECT DISTINCT application_id, seq, kind, plan_id FROM recorder_messages
), followed AS (
    SELECT e.application_id, e.seq, e.plan_id, p.seq AS last_plan_seq,
           min(e.seq) FILTER (e.plan_id = p.plan_id) OVER (PARTITION BY e.application_id, p.seq) AS confirmed_at
    FROM (FROM calls WHERE kind = 'event') e
    ASOF LEFT JOIN (FROM calls WHERE kind = 'plan') p ON p.application_id = e.application_id AND e.seq > p.seq
)
SELECT application_id, seq, plan_id,
       CASE WHEN last_plan_seq IS NULL OR seq > confirmed_at THEN 'no_pending_plan'
            WHEN seq = confirmed_at THEN 'paired' ELSE 'plan_mismatch' END AS verdict,
       CASE WHEN verdict <> 'no_pending_plan' THEN last_plan_seq END AS plan_seq
FROM followed
