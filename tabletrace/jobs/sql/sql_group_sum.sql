-- Total salary per department name, total first.
-- uses: group_sum
SELECT total_sal, dept_name FROM group_sum
