-- Pearson correlation and row count of the named tenure column pairs.
WITH pairs AS (
    SELECT 'TotalWorkingYears' AS col_a, 'YearsAtCompany' AS col_b,
           TotalWorkingYears::DOUBLE AS a, YearsAtCompany::DOUBLE AS b FROM employees
    UNION ALL SELECT 'YearsAtCompany', 'YearsWithCurrManager', YearsAtCompany, YearsWithCurrManager FROM employees
    UNION ALL SELECT 'YearsAtCompany', 'YearsSinceLastPromotion', YearsAtCompany, YearsSinceLastPromotion FROM employees
    UNION ALL SELECT 'Age', 'TotalWorkingYears', Age, TotalWorkingYears FROM employees
    UNION ALL SELECT 'JobLevel', 'MonthlyIncome', JobLevel, MonthlyIncome FROM employees),
stats AS (
    SELECT col_a, col_b, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n,
           var_pop(a) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS va,
           var_pop(b) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS vb,
           corr(a, b) AS r
    FROM pairs GROUP BY col_a, col_b)
SELECT col_a, col_b, n, CASE WHEN n >= 2 AND va > 0 AND vb > 0 THEN r END AS r FROM stats
