-- Employee-days (non-holiday, employee in in_time) where the export's clock times differ from
-- the badge log's first IN and last OUT, all truncated to whole seconds.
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
dates AS (SELECT DISTINCT work_date FROM in_long UNION SELECT DISTINCT work_date FROM out_long),
working AS (
    SELECT work_date FROM in_long WHERE ts IS NOT NULL
    UNION SELECT work_date FROM out_long WHERE ts IS NOT NULL),
holidays AS (SELECT work_date FROM dates WHERE work_date NOT IN (SELECT work_date FROM working)),
export AS (
    SELECT EmployeeID, work_date, date_trunc('second', i.ts) AS export_in,
           date_trunc('second', o.ts) AS export_out
    FROM in_long i LEFT JOIN out_long o USING (EmployeeID, work_date)
    WHERE work_date NOT IN (SELECT work_date FROM holidays)),
s AS (SELECT DISTINCT swipe_id, EmployeeID, direction, swipe_ts FROM badge_swipes
      WHERE EmployeeID IS NOT NULL),
log AS (
    SELECT EmployeeID, swipe_ts::DATE AS work_date,
           date_trunc('second', min(swipe_ts) FILTER (WHERE direction = 'IN')) AS log_in,
           date_trunc('second', max(swipe_ts) FILTER (WHERE direction = 'OUT')) AS log_out
    FROM s
    WHERE EmployeeID IN (SELECT EmployeeID FROM in_time)
      AND swipe_ts::DATE NOT IN (SELECT work_date FROM holidays)
    GROUP BY ALL)
SELECT EmployeeID, work_date, e.export_in, l.log_in, e.export_out, l.log_out
FROM export e FULL OUTER JOIN log l USING (EmployeeID, work_date)
WHERE e.export_in IS DISTINCT FROM l.log_in OR e.export_out IS DISTINCT FROM l.log_out
