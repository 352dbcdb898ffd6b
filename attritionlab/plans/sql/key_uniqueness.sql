-- Rows, null keys, distinct keys and repeated keys of EmployeeID in each HR source.
WITH k AS (
    SELECT 'employees' AS table_name, EmployeeID FROM employees
    UNION ALL SELECT 'employee_survey', EmployeeID FROM employee_survey
    UNION ALL SELECT 'manager_survey', EmployeeID FROM manager_survey
    UNION ALL SELECT 'in_time', EmployeeID FROM in_time
    UNION ALL SELECT 'out_time', EmployeeID FROM out_time),
per_key AS (
    SELECT table_name, EmployeeID, count(*) AS c FROM k WHERE EmployeeID IS NOT NULL
    GROUP BY ALL),
totals AS (
    SELECT table_name, count(*) AS rows, count(*) FILTER (WHERE EmployeeID IS NULL) AS null_keys
    FROM k GROUP BY table_name)
SELECT t.table_name, t.rows, t.null_keys,
       count(p.EmployeeID) AS distinct_keys,
       count(p.EmployeeID) FILTER (WHERE p.c > 1) AS repeated_keys,
       t.null_keys = 0 AND count(p.EmployeeID) FILTER (WHERE p.c > 1) = 0 AS is_key
FROM totals t LEFT JOIN per_key p USING (table_name)
GROUP BY t.table_name, t.rows, t.null_keys
