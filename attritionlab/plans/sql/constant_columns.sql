-- Whether each column of employees holds more than one value (null counted as a value).
WITH long AS (
    SELECT column_name, v
    FROM (SELECT COLUMNS(*)::VARCHAR FROM employees)
         UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
SELECT column_name, count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) > 1 AS kept
FROM long GROUP BY column_name
