-- Weekly hours, days off and overtime per employee from the badge log, over every date on
-- which anyone swiped.
WITH s AS (SELECT DISTINCT swipe_id, EmployeeID, direction, swipe_ts FROM badge_swipes
           WHERE EmployeeID IS NOT NULL),
d AS (
    SELECT EmployeeID, swipe_ts::DATE AS work_date,
           min(swipe_ts) FILTER (WHERE direction = 'IN') AS first_in,
           max(swipe_ts) FILTER (WHERE direction = 'OUT') AS last_out
    FROM s GROUP BY ALL),
dates AS (SELECT DISTINCT work_date FROM d),
people AS (SELECT DISTINCT EmployeeID FROM d),
grid AS (
    SELECT p.EmployeeID, t.work_date,
           coalesce((epoch_us(d.last_out) - epoch_us(d.first_in)) / 1e6 / 3600, 0.0) AS hours
    FROM people p CROSS JOIN dates t
    LEFT JOIN d ON d.EmployeeID = p.EmployeeID AND d.work_date = t.work_date)
SELECT EmployeeID, sum(hours) / 52 AS avg_workhours_per_week,
       count(*) FILTER (WHERE hours = 0) AS Num_of_days_off,
       CASE WHEN sum(hours) / 52 / 40 > 1 THEN 1 ELSE 0 END AS overtime
FROM grid GROUP BY EmployeeID
