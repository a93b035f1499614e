-- The columns of every write, also of one that sits directly on a scan.
-- uses: readable_runs, operations, attributes
WITH listed AS (
    SELECT r.plan_id, output_source, is_scan,
           (generate_subscripts(outputs, 1) - 1)::INT AS pos, unnest(outputs) AS attr_id
    FROM readable_runs r
    JOIN operations o ON o.plan_id = r.plan_id AND op_id = (doc ->> '$.operations.write.childIds[0]')
)
SELECT listed.*, name, data_type FROM listed LEFT JOIN attributes USING (plan_id, attr_id)
