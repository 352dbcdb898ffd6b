-- Right-closed age and monthly income bands.
SELECT EmployeeID,
       CASE WHEN Age IS NULL THEN NULL WHEN Age <= 30 THEN 'Under_30' WHEN Age <= 40 THEN '31_40'
            WHEN Age <= 50 THEN '41_50' ELSE 'over_50' END AS AgeGroup,
       CASE WHEN MonthlyIncome IS NULL THEN NULL WHEN MonthlyIncome <= 50000 THEN '0 to 50k'
            WHEN MonthlyIncome <= 100000 THEN '50k to 100k'
            WHEN MonthlyIncome <= 150000 THEN '100k to 150k' ELSE 'more than 150k' END AS IncomeBand
FROM employees
