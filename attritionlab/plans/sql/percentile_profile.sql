-- Linearly interpolated percentiles 0..100 of ten numeric HR columns.
WITH long AS (
    SELECT column_name, x::DOUBLE AS x
    FROM (UNPIVOT (SELECT Age, DistanceFromHome, MonthlyIncome, NumCompaniesWorked,
                          PercentSalaryHike, TotalWorkingYears, TrainingTimesLastYear,
                          YearsAtCompany, YearsSinceLastPromotion, YearsWithCurrManager
                   FROM employees)
          ON COLUMNS(*) INTO NAME column_name VALUE x)),
ranked AS (
    SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) - 1 AS pos,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM long),
grid AS (
    SELECT DISTINCT r.column_name, r.n, p.pct::INTEGER AS pct, (r.n - 1) * p.pct / 100.0 AS h
    FROM ranked r CROSS JOIN range(0, 101) p(pct))
SELECT g.column_name, g.pct,
       lo.x + (g.h - floor(g.h)) * (coalesce(hi.x, lo.x) - lo.x) AS value
FROM grid g
JOIN ranked lo ON lo.column_name = g.column_name AND lo.pos = floor(g.h)
LEFT JOIN ranked hi ON hi.column_name = g.column_name AND hi.pos = floor(g.h) + 1
