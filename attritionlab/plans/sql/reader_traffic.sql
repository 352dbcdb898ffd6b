-- Distinct swipes and employees per reader, its share of all swipes and its rank.
WITH s AS (SELECT DISTINCT swipe_id, EmployeeID, reader_id FROM badge_swipes),
r AS (SELECT reader_id, count(*) AS swipes, count(DISTINCT EmployeeID) AS employees
      FROM s GROUP BY reader_id)
SELECT r.reader_id, g.site, r.swipes, r.employees,
       r.swipes / (SELECT count(*) FROM s) AS share,
       (row_number() OVER (ORDER BY r.swipes DESC, r.reader_id))::INTEGER AS rank
FROM r LEFT JOIN badge_readers g USING (reader_id)
