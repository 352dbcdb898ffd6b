-- Outliers (outside the Tukey fences) and nulls of five skewed columns replaced by the
-- median of the remaining values.
WITH long AS (
    SELECT EmployeeID, column_name, x::DOUBLE AS x
    FROM (UNPIVOT (SELECT EmployeeID, MonthlyIncome, YearsSinceLastPromotion, YearsAtCompany,
                          TotalWorkingYears, YearsWithCurrManager FROM employees)
          ON COLUMNS(* EXCLUDE (EmployeeID)) INTO NAME column_name VALUE x)),
ranked AS (
    SELECT column_name, x, row_number() OVER (PARTITION BY column_name ORDER BY x) AS rk,
           count(*) OVER (PARTITION BY column_name) AS n
    FROM long),
depth AS (SELECT DISTINCT column_name, n, floor((n + 3) / 2) / 2 AS d FROM ranked),
hinges AS (
    SELECT d.column_name,
           avg(r.x) FILTER (WHERE r.rk IN (floor(d.d), ceil(d.d))) AS lo,
           avg(r.x) FILTER (WHERE r.rk IN (d.n + 1 - floor(d.d), d.n + 1 - ceil(d.d))) AS hi
    FROM depth d JOIN ranked r USING (column_name) GROUP BY d.column_name),
fences AS (SELECT column_name, lo - 1.5 * (hi - lo) AS lf, hi + 1.5 * (hi - lo) AS uf FROM hinges),
medians AS (
    SELECT l.column_name, quantile_cont(l.x, 0.5) AS m
    FROM long l JOIN fences f USING (column_name)
    WHERE l.x >= f.lf AND l.x <= f.uf GROUP BY l.column_name),
fixed AS (
    SELECT l.EmployeeID, l.column_name, CASE WHEN l.x >= f.lf AND l.x <= f.uf THEN l.x ELSE m.m END AS x
    FROM long l JOIN fences f USING (column_name) JOIN medians m USING (column_name)),
wide AS (
    SELECT e.EmployeeID, c.column_name, coalesce(fx.x, m.m) AS x
    FROM employees e CROSS JOIN medians c
    LEFT JOIN fixed fx ON fx.EmployeeID = e.EmployeeID AND fx.column_name = c.column_name
    JOIN medians m ON m.column_name = c.column_name)
SELECT EmployeeID,
       max(x) FILTER (WHERE column_name = 'MonthlyIncome') AS MonthlyIncome,
       max(x) FILTER (WHERE column_name = 'YearsSinceLastPromotion') AS YearsSinceLastPromotion,
       max(x) FILTER (WHERE column_name = 'YearsAtCompany') AS YearsAtCompany,
       max(x) FILTER (WHERE column_name = 'TotalWorkingYears') AS TotalWorkingYears,
       max(x) FILTER (WHERE column_name = 'YearsWithCurrManager') AS YearsWithCurrManager
FROM wide GROUP BY EmployeeID
