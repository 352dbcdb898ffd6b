-- Tukey hinges, 1.5-spread fences and outlier counts of ten numeric HR columns.
WITH long AS (
    SELECT column_name, x::DOUBLE AS x
    FROM (UNPIVOT (SELECT Age, DistanceFromHome, MonthlyIncome, NumCompaniesWorked,
                          PercentSalaryHike, TotalWorkingYears, TrainingTimesLastYear,
                          YearsAtCompany, YearsSinceLastPromotion, YearsWithCurrManager
                   FROM employees)
          ON COLUMNS(*) INTO NAME column_name VALUE x)),
ranked AS (
    SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS rk,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM long),
depth AS (SELECT DISTINCT column_name, n, floor((n + 3) / 2) / 2 AS d FROM ranked),
hinges AS (
    SELECT d.column_name, d.n,
           avg(r.x) FILTER (WHERE r.rk IN (floor(d.d), ceil(d.d))) AS lower_hinge,
           avg(r.x) FILTER (WHERE r.rk IN (d.n + 1 - floor(d.d), d.n + 1 - ceil(d.d))) AS upper_hinge
    FROM depth d JOIN ranked r USING (column_name) GROUP BY d.column_name, d.n),
fences AS (
    SELECT *, lower_hinge - 1.5 * (upper_hinge - lower_hinge) AS lower_fence,
              upper_hinge + 1.5 * (upper_hinge - lower_hinge) AS upper_fence
    FROM hinges)
SELECT f.column_name, f.n, f.lower_hinge, f.upper_hinge, f.lower_fence, f.upper_fence,
       count(*) FILTER (WHERE l.x < f.lower_fence OR l.x > f.upper_fence) AS outliers
FROM fences f JOIN long l USING (column_name)
GROUP BY ALL
