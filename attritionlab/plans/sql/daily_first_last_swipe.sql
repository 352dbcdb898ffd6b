-- First IN and last OUT per employee and day of the badge log, with the day's swipe count.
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
FROM d
