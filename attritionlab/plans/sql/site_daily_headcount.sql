-- Distinct employees and distinct IN swipes per site and day, at registered readers.
WITH s AS (SELECT DISTINCT swipe_id, EmployeeID, reader_id, direction, swipe_ts FROM badge_swipes
           WHERE EmployeeID IS NOT NULL AND direction = 'IN')
SELECT r.site, s.swipe_ts::DATE AS work_date, count(DISTINCT s.EmployeeID) AS headcount,
       count(*) AS in_swipes
FROM s JOIN badge_readers r USING (reader_id)
GROUP BY ALL
