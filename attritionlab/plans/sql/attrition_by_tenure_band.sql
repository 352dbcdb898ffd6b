-- Leavers per right-closed band of each career-length column; two columns have nulls, which take the median.
WITH filled AS (
    SELECT Attrition, YearsAtCompany, YearsSinceLastPromotion, YearsWithCurrManager,
           coalesce(NumCompaniesWorked, (SELECT median(NumCompaniesWorked) FROM employees)) AS NumCompaniesWorked,
           coalesce(TotalWorkingYears, (SELECT median(TotalWorkingYears) FROM employees)) AS TotalWorkingYears
    FROM employees),
banded AS (
    SELECT 'NumCompaniesWorked' AS variable, Attrition, CASE WHEN NumCompaniesWorked <= 2 THEN '0_2'
           WHEN NumCompaniesWorked <= 5 THEN '3_5' WHEN NumCompaniesWorked <= 8 THEN '6_8' ELSE 'over_8' END AS band
    FROM filled
    UNION ALL SELECT 'YearsWithCurrManager', Attrition, CASE WHEN YearsWithCurrManager <= 2 THEN '0_2'
           WHEN YearsWithCurrManager <= 5 THEN '3_5' WHEN YearsWithCurrManager <= 8 THEN '6_8' ELSE 'over_8' END
    FROM filled
    UNION ALL SELECT 'YearsSinceLastPromotion', Attrition, CASE WHEN YearsSinceLastPromotion <= 3 THEN '0_2'
           WHEN YearsSinceLastPromotion <= 5 THEN '3_5' WHEN YearsSinceLastPromotion <= 9 THEN '6_9' ELSE 'over_9' END
    FROM filled
    UNION ALL SELECT 'YearsAtCompany', Attrition, CASE WHEN YearsAtCompany <= 2 THEN '0_2' WHEN YearsAtCompany <= 5
           THEN '3_5' WHEN YearsAtCompany <= 8 THEN '6_8' WHEN YearsAtCompany <= 11 THEN '8_11' ELSE 'over_11' END
    FROM filled
    UNION ALL SELECT 'TotalWorkingYears', Attrition, CASE WHEN TotalWorkingYears <= 3 THEN '0_3'
           WHEN TotalWorkingYears <= 7 THEN '4_7' WHEN TotalWorkingYears <= 11 THEN '8_11' WHEN TotalWorkingYears <= 15
           THEN '12_15' WHEN TotalWorkingYears <= 20 THEN '16_20' ELSE 'over_21' END
    FROM filled)
SELECT variable, band, count(*) AS employees, count(*) FILTER (WHERE Attrition = 'Yes') AS leavers,
       count(*) FILTER (WHERE Attrition = 'Yes') / count(*) AS attrition_rate
FROM banded GROUP BY ALL
