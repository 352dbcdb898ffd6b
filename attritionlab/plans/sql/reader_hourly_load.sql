-- Distinct swipes per reader and hour of day, the busiest single date, and the site's busiest hour.
WITH s AS (SELECT DISTINCT swipe_id, reader_id, swipe_ts FROM badge_swipes),
per_day AS (SELECT reader_id, hour(swipe_ts) AS hour, swipe_ts::DATE AS day, count(*) AS n FROM s GROUP BY ALL),
load AS (SELECT reader_id, hour, site, sum(n)::BIGINT AS swipes, max(n) AS busiest_day_swipes
         FROM per_day LEFT JOIN badge_readers USING (reader_id) GROUP BY ALL),
site_hour AS (SELECT site, hour, sum(swipes) AS n FROM load WHERE site IS NOT NULL GROUP BY ALL),
peak AS (SELECT site, hour AS site_peak_hour FROM site_hour
         QUALIFY row_number() OVER (PARTITION BY site ORDER BY n DESC, hour) = 1)
SELECT reader_id, hour::INT AS hour, site, swipes, busiest_day_swipes, site_peak_hour::INT AS site_peak_hour
FROM load LEFT JOIN peak USING (site)
