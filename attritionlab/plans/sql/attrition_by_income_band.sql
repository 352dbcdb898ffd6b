-- Leavers per right-closed income band and job level.
SELECT CASE WHEN MonthlyIncome <= 50000 THEN '0 to 50k' WHEN MonthlyIncome <= 100000 THEN '50k to 100k'
            WHEN MonthlyIncome <= 150000 THEN '100k to 150k' ELSE 'more than 150k' END AS IncomeBand,
       JobLevel, count(*) AS employees, count(*) FILTER (WHERE Attrition = 'Yes') AS leavers,
       count(*) FILTER (WHERE Attrition = 'Yes') / count(*) AS attrition_rate
FROM employees GROUP BY ALL
