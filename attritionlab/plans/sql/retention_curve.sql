-- Leavers per year of service, counted date by date over 2026, and the chained share that stays.
WITH dates AS (
    SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS day),
employed AS (
    SELECT r.Department, (day - r.hired_on) // 365 + 1 AS service_year, day = r.left_on AS leaves
    FROM employment_register r JOIN dates
      ON day >= r.hired_on AND (r.left_on IS NULL OR day <= r.left_on)),
rates AS (
    SELECT Department, service_year::INTEGER AS service_year, count(*) AS employed_days,
           count(*) FILTER (leaves) AS leavers, 365.0 * count(*) FILTER (leaves) / count(*) AS yearly_rate
    FROM employed GROUP BY ALL)
SELECT *, CASE WHEN count(*) OVER w = service_year THEN exp(-sum(yearly_rate) OVER w) END AS retained
FROM rates WINDOW w AS (PARTITION BY Department ORDER BY service_year)
