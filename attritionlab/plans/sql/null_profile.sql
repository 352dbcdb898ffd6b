-- Null counts per column of the HR export and both surveys.
WITH long AS (
    SELECT 'employees' AS table_name, column_name, v IS NULL AS is_null
    FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
         UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employee_survey', column_name, v IS NULL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM employee_survey)
         UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'manager_survey', column_name, v IS NULL
    FROM (SELECT COLUMNS(*)::VARCHAR FROM manager_survey)
         UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT table_name, column_name, count(*) AS rows, count(*) FILTER (WHERE is_null) AS nulls,
       count(*) FILTER (WHERE is_null) > 0 AS has_nulls
FROM long GROUP BY table_name, column_name
