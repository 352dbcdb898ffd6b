-- Pearson correlation of every ordered pair of integer columns of employees.
WITH long AS (
    SELECT EmployeeID, column_name, x::DOUBLE AS x
    FROM employees UNPIVOT (x FOR column_name IN (
        Age, DistanceFromHome, Education, EmployeeCount, JobLevel, MonthlyIncome,
        NumCompaniesWorked, PercentSalaryHike, StandardHours, StockOptionLevel,
        TotalWorkingYears, TrainingTimesLastYear, YearsAtCompany, YearsSinceLastPromotion,
        YearsWithCurrManager))),
names AS (SELECT DISTINCT column_name FROM (DESCRIBE employees)
          WHERE column_type = 'INTEGER'),
pairs AS (
    SELECT a.column_name AS col_a, b.column_name AS col_b, count(*) AS n,
           var_pop(a.x) AS va, var_pop(b.x) AS vb, corr(a.x, b.x) AS r
    FROM long a JOIN long b USING (EmployeeID) GROUP BY ALL)
SELECT x.column_name AS col_a, y.column_name AS col_b,
       CASE WHEN p.n >= 2 AND p.va > 0 AND p.vb > 0 THEN p.r END AS r
FROM names x CROSS JOIN names y
LEFT JOIN pairs p ON p.col_a = x.column_name AND p.col_b = y.column_name
