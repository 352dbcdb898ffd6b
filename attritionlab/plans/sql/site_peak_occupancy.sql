-- Most employees inside each site at once per day, counted anew at every arrival.
WITH s AS (SELECT DISTINCT swipe_id, EmployeeID, reader_id, direction, swipe_ts, swipe_ts::DATE AS work_date
           FROM badge_swipes WHERE EmployeeID IS NOT NULL AND swipe_ts IS NOT NULL),
moves AS (SELECT *, coalesce(lead(swipe_ts) OVER (PARTITION BY EmployeeID, work_date ORDER BY swipe_ts, swipe_id),
                             work_date + INTERVAL 1 DAY) AS left_at
          FROM s),
stays AS (SELECT r.site, work_date, swipe_ts, left_at
          FROM moves JOIN (SELECT DISTINCT reader_id, site FROM badge_readers) r USING (reader_id)
          WHERE direction = 'IN' AND left_at > swipe_ts AND r.site IS NOT NULL),
counted AS (SELECT a.site, a.work_date, a.swipe_ts, count(*) AS inside
            FROM (SELECT DISTINCT site, work_date, swipe_ts FROM stays) a
            JOIN stays b ON a.site = b.site AND a.work_date = b.work_date
                AND b.swipe_ts <= a.swipe_ts AND a.swipe_ts < b.left_at
            GROUP BY ALL)
SELECT site, work_date, max(inside) AS peak,
       (SELECT min(swipe_ts) FROM counted d WHERE d.site = c.site AND d.work_date = c.work_date
            AND d.inside = max(c.inside)) AS peak_at
FROM counted c GROUP BY site, work_date
