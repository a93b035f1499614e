-- The stamps and name of every archived run.
-- uses: run_envelope, archive_key
SELECT * FROM run_envelope JOIN archive_key USING (plan_id)
