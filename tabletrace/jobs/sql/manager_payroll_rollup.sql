-- Head count and salary beneath every manager, from all pairs of a report and a manager.
WITH RECURSIVE people AS (
    SELECT emp_id, manager_id, salary FROM employees WHERE emp_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY emp_id ORDER BY salary DESC NULLS LAST, manager_id DESC NULLS LAST) = 1
), lines AS (
    SELECT emp_id, manager_id, salary, [emp_id] AS passed FROM people
    UNION ALL
    SELECT boss.emp_id, boss.manager_id, lines.salary, list_append(passed, boss.emp_id)
    FROM lines JOIN people boss ON boss.emp_id = lines.manager_id
    WHERE NOT list_contains(passed, boss.emp_id)
)
SELECT emp_id, count(*) FILTER (len(passed) = 2) AS n_direct, count(*) AS n_reports,
       (max(len(passed)) - 1)::INT AS depth, sum(salary)::BIGINT AS total_sal
FROM lines WHERE len(passed) > 1 GROUP BY emp_id
