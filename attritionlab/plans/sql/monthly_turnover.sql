-- Headcount, hires, leavers and turnover per department and month of 2026.
WITH months AS (
    SELECT unnest(generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH))::DATE AS month),
people AS (
    SELECT * FROM employment_register WHERE left_on IS NULL OR left_on >= hired_on),
counted AS (
    SELECT d.Department, m.month,
           count(*) FILTER (p.hired_on < m.month AND (p.left_on IS NULL OR p.left_on >= m.month)) AS opening,
           count(*) FILTER (date_trunc('month', p.hired_on) = m.month) AS hires,
           count(*) FILTER (date_trunc('month', p.left_on) = m.month) AS leavers
    FROM (SELECT DISTINCT Department FROM employment_register) d CROSS JOIN months m
    LEFT JOIN people p ON p.Department IS NOT DISTINCT FROM d.Department
    GROUP BY ALL)
SELECT Department, month, opening, hires, leavers, opening + hires - leavers AS closing,
       leavers / nullif((opening + (opening + hires - leavers)) / 2.0, 0) AS turnover_rate
FROM counted
