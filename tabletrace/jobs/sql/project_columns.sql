-- Name, gender, department name and salary of all staff.
SELECT name, gender, dept_name, salary FROM employees LEFT JOIN departments USING (dept_id)
