-- The last entry of every attribute id, and how many entries the id has.
-- uses: readable_runs
WITH entries AS (
    SELECT plan_id, generate_subscripts(listed, 1) AS entry_no, unnest(listed) AS entry
    FROM (SELECT plan_id, json_extract(doc, '$.attributes[*]') AS listed FROM readable_runs)
)
SELECT plan_id, entry ->> 'id' AS attr_id, arg_max(entry, entry_no) ->> 'name' AS name,
       arg_max(entry, entry_no) ->> 'dataType' AS data_type, count(*) AS n_entries
FROM entries WHERE attr_id IS NOT NULL GROUP BY plan_id, attr_id
