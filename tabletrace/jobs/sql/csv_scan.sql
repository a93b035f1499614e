-- Every data line of the employee feed with its status and, if sound, its typed values.
-- uses: csv_fields
WITH lines AS (
    SELECT file_path, line_no, list(field ORDER BY pos) AS fields,
           CASE WHEN count(*) <> 7 THEN 'field_count'
                WHEN bool_or((pos IN (0, 2, 4) AND width > 2) OR (pos IN (3, 6) AND width > 1)) THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM csv_fields WHERE feed = 'employees' AND line_no > 1 GROUP BY file_path, line_no
)
SELECT file_path, line_no, status, v[1]::BIGINT AS emp_id, v[2] AS name, v[3]::BIGINT AS manager_id,
       v[4]::INT AS year_joined, v[5]::BIGINT AS dept_id, v[6] AS gender, v[7]::INT AS salary
FROM (SELECT *, CASE WHEN status = 'ok' THEN fields END AS v FROM lines)
