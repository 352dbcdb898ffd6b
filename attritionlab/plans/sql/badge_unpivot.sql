-- Parsed clock-in and clock-out per employee in either table and non-holiday date.
WITH in_long AS (
    SELECT EmployeeID, strptime(substr(c, 2), '%Y_%m_%d')::DATE AS work_date,
           CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(v, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM in_time UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (EmployeeID))))),
out_long AS (
    SELECT EmployeeID, strptime(substr(c, 2), '%Y_%m_%d')::DATE AS work_date,
           CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(v, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM out_time UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (EmployeeID))))),
working AS (
    SELECT work_date FROM in_long WHERE ts IS NOT NULL
    UNION SELECT work_date FROM out_long WHERE ts IS NOT NULL)
SELECT EmployeeID, work_date, i.ts AS clock_in, o.ts AS clock_out
FROM in_long i FULL OUTER JOIN out_long o USING (EmployeeID, work_date)
WHERE work_date IN (SELECT work_date FROM working)
