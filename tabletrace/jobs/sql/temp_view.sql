-- The content of the staff view.
-- uses: project_columns
SELECT * FROM project_columns
