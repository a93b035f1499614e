-- Total salary per department name.
SELECT dept_name, sum(salary)::BIGINT AS total_sal
FROM employees LEFT JOIN departments USING (dept_id)
GROUP BY dept_name
