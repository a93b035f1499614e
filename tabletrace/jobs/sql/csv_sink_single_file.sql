-- Total salary per department name, after CSV has turned the empty name into null.
-- uses: group_sum
SELECT nullif(dept_name, '') AS dept_name, total_sal FROM group_sum
