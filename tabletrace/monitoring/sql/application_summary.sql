-- Each application's confirmed and unconfirmed plans and its rejected events.
-- uses: plan_event_pairing, event_reports
WITH calls AS (
    SELECT DISTINCT application_id, seq, kind, sent_at FROM recorder_messages WHERE kind IN ('plan', 'event')
), pairs AS (
    SELECT application_id, plan_seq AS seq, failed, true AS is_paired
    FROM plan_event_pairing JOIN event_reports USING (application_id, seq) WHERE verdict = 'paired'
)
SELECT application_id, count(*) FILTER (kind = 'plan') AS n_plans, count(is_paired) AS n_paired,
       n_plans - n_paired AS n_unpaired_plans, count(*) - n_plans - n_paired AS n_rejected_events,
       count(*) FILTER (failed) AS n_failed,
       coalesce(arg_max(is_paired IS NULL, seq) FILTER (kind = 'plan'), false) AS is_waiting,
       min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM calls LEFT JOIN pairs USING (application_id, seq) GROUP BY application_id
