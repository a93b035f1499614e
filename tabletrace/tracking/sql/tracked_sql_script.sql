-- The sources of the staff reports as their text gives them, with the rows that each must have.
WITH placed AS (
    SELECT dept_name, gender FROM employees LEFT JOIN departments USING (dept_id)
), sizes(write_name, n_rows) AS (
    SELECT 'pay_context', count(*) FROM employees
    UNION ALL
    SELECT 'name_parts', count(*) FROM employees, unnest(string_split(name, ' ')) AS parts(part)
    WHERE part <> ''
    UNION ALL
    SELECT 'subtotals', count(*) FROM (SELECT 1 FROM placed GROUP BY ROLLUP (dept_name, gender))
), sources(write_name, target_column, source_table, source_column) AS (
    VALUES ('pay_context', 'emp_id', 'employees', 'emp_id'),
           ('pay_context', 'dept_total', 'employees', 'salary'),
           ('pay_context', 'top_salary', 'employees', 'salary'),
           ('name_parts', 'emp_id', 'employees', 'emp_id'),
           ('name_parts', 'name_part', 'employees', 'name'),
           ('subtotals', 'dept_name', 'departments', 'dept_name'),
           ('subtotals', 'gender', 'employees', 'gender'),
           ('subtotals', 'total_sal', 'employees', 'salary')
)
SELECT * FROM sources JOIN sizes USING (write_name)
