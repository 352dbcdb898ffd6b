-- Longest runs of consecutive weeks above 40 hours per employee in both clock tables.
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
weeks AS (
    SELECT EmployeeID, date_trunc('week', work_date)::DATE AS week,
           sum(coalesce(epoch(o.ts) - epoch(i.ts), 0)) AS seconds
    FROM in_long i JOIN out_long o USING (EmployeeID, work_date)
    WHERE work_date IN (SELECT work_date FROM working)
    GROUP BY ALL HAVING sum(coalesce(epoch(o.ts) - epoch(i.ts), 0)) > 144000),
starts AS (
    SELECT *, NOT EXISTS (FROM weeks p WHERE p.EmployeeID = w.EmployeeID AND p.week = w.week - 7) AS opens
    FROM weeks w),
runs AS (SELECT *, count_if(opens) OVER (PARTITION BY EmployeeID ORDER BY week) AS run FROM starts)
SELECT EmployeeID, min(week) AS first_week, count(*)::INTEGER AS weeks, sum(seconds) / 3600 AS hours
FROM runs GROUP BY EmployeeID, run
