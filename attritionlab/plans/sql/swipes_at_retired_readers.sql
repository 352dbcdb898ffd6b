-- Swipes at registered readers dated before installation or on or after retirement.
WITH s AS (SELECT DISTINCT swipe_id, reader_id, swipe_ts FROM badge_swipes)
SELECT s.swipe_id, s.reader_id, s.swipe_ts,
       CASE WHEN s.swipe_ts::DATE < r.installed_on THEN 'before_install'
            ELSE 'after_retirement' END AS issue
FROM s JOIN badge_readers r USING (reader_id)
WHERE s.swipe_ts::DATE < r.installed_on
   OR (r.retired_on IS NOT NULL AND s.swipe_ts::DATE >= r.retired_on)
