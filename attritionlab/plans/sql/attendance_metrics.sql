-- Average weekly hours (52 weeks), days off and overtime (over 40 hours a week) per employee.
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
    UNION SELECT work_date FROM out_long WHERE ts IS NOT NULL),
daily AS (
    SELECT EmployeeID, coalesce((epoch(o.ts) - epoch(i.ts)) / 3600.0, 0.0) AS hours
    FROM in_long i JOIN out_long o USING (EmployeeID, work_date)
    WHERE work_date IN (SELECT work_date FROM working))
SELECT EmployeeID, sum(hours) / 52 AS avg_workhours_per_week,
       count(*) FILTER (WHERE hours = 0) AS Num_of_days_off,
       CASE WHEN sum(hours) / 52 / 40 > 1 THEN 1 ELSE 0 END AS overtime
FROM daily GROUP BY EmployeeID
