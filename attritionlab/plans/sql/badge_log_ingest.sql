-- Distinct swipes with a known badge at a registered reader, with the swipe's calendar date.
SELECT DISTINCT s.swipe_id, s.EmployeeID, s.reader_id, s.direction, s.swipe_ts, s.received_at,
       s.swipe_ts::DATE AS work_date
FROM badge_swipes s
WHERE s.EmployeeID IS NOT NULL AND s.reader_id IN (SELECT reader_id FROM badge_readers)
