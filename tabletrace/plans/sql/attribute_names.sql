-- The column name behind every attribute id.
-- uses: attributes
SELECT plan_id, attr_id, name FROM attributes
