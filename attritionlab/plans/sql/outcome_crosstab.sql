-- Employees per explored variable, level and attrition outcome, with the outcome's share
-- within the level.
WITH long AS (
    SELECT variable, level, Attrition
    FROM (SELECT Attrition, BusinessTravel, Department, Education::VARCHAR AS Education,
                 EducationField, Gender, JobLevel::VARCHAR AS JobLevel, JobRole, MaritalStatus,
                 StockOptionLevel::VARCHAR AS StockOptionLevel,
                 NumCompaniesWorked::VARCHAR AS NumCompaniesWorked,
                 YearsWithCurrManager::VARCHAR AS YearsWithCurrManager,
                 DistanceFromHome::VARCHAR AS DistanceFromHome,
                 TotalWorkingYears::VARCHAR AS TotalWorkingYears,
                 YearsSinceLastPromotion::VARCHAR AS YearsSinceLastPromotion,
                 YearsAtCompany::VARCHAR AS YearsAtCompany,
                 TrainingTimesLastYear::VARCHAR AS TrainingTimesLastYear
          FROM employees)
         UNPIVOT INCLUDE NULLS (level FOR variable IN (COLUMNS(* EXCLUDE (Attrition))))),
cells AS (SELECT variable, level, Attrition, count(*) AS employees FROM long GROUP BY ALL)
SELECT variable, level, Attrition, employees,
       employees / sum(employees) OVER (PARTITION BY variable, level) AS share
FROM cells
