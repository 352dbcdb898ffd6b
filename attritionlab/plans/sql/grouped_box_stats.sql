-- Quartiles, whiskers and outlier counts of numeric HR variables per attrition outcome.
WITH long AS (
    SELECT variable, Attrition, x::DOUBLE AS x
    FROM (SELECT Attrition, Age, DistanceFromHome, MonthlyIncome, PercentSalaryHike,
                 TotalWorkingYears, TrainingTimesLastYear, YearsAtCompany,
                 YearsSinceLastPromotion, YearsWithCurrManager FROM employees)
         UNPIVOT (x FOR variable IN (COLUMNS(* EXCLUDE (Attrition))))),
q AS (
    SELECT variable, Attrition, count(*) AS n, quantile_cont(x, 0.25) AS q1,
           quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM long GROUP BY ALL)
SELECT q.variable, q.Attrition, q.n, q.q1, q.median, q.q3,
       min(l.x) FILTER (WHERE l.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(l.x) FILTER (WHERE l.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE l.x < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR l.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN long l ON l.variable = q.variable AND l.Attrition IS NOT DISTINCT FROM q.Attrition
GROUP BY q.variable, q.Attrition, q.n, q.q1, q.median, q.q3
