-- Min, interpolated quartiles, mean, max and null count of each integer column of employees.
WITH long AS (
    SELECT column_name, x::DOUBLE AS x
    FROM (SELECT * EXCLUDE (EmployeeID) FROM employees)
         UNPIVOT INCLUDE NULLS (x FOR column_name IN (
             Age, DistanceFromHome, Education, EmployeeCount, JobLevel, MonthlyIncome,
             NumCompaniesWorked, PercentSalaryHike, StandardHours, StockOptionLevel,
             TotalWorkingYears, TrainingTimesLastYear, YearsAtCompany, YearsSinceLastPromotion,
             YearsWithCurrManager)))
SELECT column_name, min(x) AS min, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       avg(x) AS mean, quantile_cont(x, 0.75) AS q3, max(x) AS max,
       count(*) FILTER (WHERE x IS NULL) AS nulls
FROM long GROUP BY column_name
