-- All staff with both department keys and the organisation's name.
SELECT name, gender, e.dept_id AS emp_dept_id, d.dept_id, dept_name, salary, 'Example Org' AS org_name
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
