-- The type of each lower-cased column name that a run writes.
-- uses: written_columns
SELECT plan_id, lower(name) AS column_name, first(data_type ORDER BY pos) AS data_type
FROM written_columns WHERE name IS NOT NULL GROUP BY ALL
