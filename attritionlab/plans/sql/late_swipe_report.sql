-- Per reader and day: distinct swipes, swipes stored over an hour late, the largest delay
-- and the number of retransmitted rows.
WITH s AS (SELECT DISTINCT swipe_id, reader_id, swipe_ts, received_at FROM badge_swipes),
rows_per AS (SELECT reader_id, swipe_ts::DATE AS work_date, count(*) AS all_rows
             FROM badge_swipes GROUP BY ALL),
d AS (
    SELECT reader_id, swipe_ts::DATE AS work_date, count(*) AS swipes,
           count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(swipe_ts)) / 1e6 > 3600) AS late_swipes,
           max((epoch_us(received_at) - epoch_us(swipe_ts)) / 1e6) AS max_delay_seconds
    FROM s GROUP BY ALL)
SELECT d.reader_id, d.work_date, d.swipes, d.late_swipes, d.max_delay_seconds,
       r.all_rows - d.swipes AS repeats
FROM d JOIN rows_per r USING (reader_id, work_date)
