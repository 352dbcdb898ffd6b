-- Hours and absence of later leavers per week before their notice, beside stayers on the same dates.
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
    SELECT EmployeeID, work_date,
           coalesce((epoch(o.ts) - epoch(i.ts)) / 3600.0, 0.0) AS hours
    FROM in_long i JOIN out_long o USING (EmployeeID, work_date)
    WHERE work_date IN (SELECT work_date FROM working)),
stayers AS (
    SELECT work_date, avg(hours) AS hours, avg((hours = 0)::INT) AS absence
    FROM daily JOIN employment_register USING (EmployeeID)
    WHERE notice_on IS NULL AND left_on IS NULL GROUP BY work_date)
SELECT ((notice_on::DATE - d.work_date - 1) // 7 + 1)::INT AS weeks_before, count(DISTINCT EmployeeID) AS leavers,
       count(*) AS leaver_days, avg(d.hours) AS leaver_hours, avg((d.hours = 0)::INT) AS leaver_absence,
       avg(s.hours) AS stayer_hours, avg(s.absence) AS stayer_absence
FROM daily d JOIN employment_register USING (EmployeeID) LEFT JOIN stayers s USING (work_date)
WHERE d.work_date < notice_on GROUP BY 1
