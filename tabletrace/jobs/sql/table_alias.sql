-- Each employee's department key beside the lookup's.
SELECT e.emp_id, e.dept_id AS emp_dept_id, d.dept_id
FROM employees e LEFT JOIN departments d ON e.dept_id = d.dept_id
