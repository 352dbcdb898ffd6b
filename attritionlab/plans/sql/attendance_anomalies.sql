-- Employee-days that end before they start or last over 12 hours, per source.
WITH export AS (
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
WHERE work_date IN (SELECT work_date FROM working)),
log AS (
WITH s AS (SELECT DISTINCT swipe_id, EmployeeID, direction, swipe_ts FROM badge_swipes
           WHERE EmployeeID IS NOT NULL),
d AS (
    SELECT EmployeeID, swipe_ts::DATE AS work_date,
           min(swipe_ts) FILTER (WHERE direction = 'IN') AS first_in,
           max(swipe_ts) FILTER (WHERE direction = 'OUT') AS last_out,
           count(*) AS swipes
    FROM s GROUP BY ALL)
SELECT EmployeeID, work_date, first_in, last_out,
       (epoch_us(last_out) - epoch_us(first_in)) / 1e6 / 3600 AS hours, swipes
FROM d),
days AS (
    SELECT 'export' AS source, EmployeeID, work_date, clock_in, clock_out FROM export
    UNION ALL SELECT 'log', EmployeeID, work_date, first_in, last_out FROM log)
SELECT source, EmployeeID, work_date,
       CASE WHEN clock_out < clock_in THEN 'out_before_in' ELSE 'too_long' END AS issue, clock_in, clock_out,
       (epoch_us(clock_out) - epoch_us(clock_in)) / 1e6 / 3600 AS hours
FROM days WHERE clock_out < clock_in OR clock_out > clock_in + INTERVAL 12 HOUR
