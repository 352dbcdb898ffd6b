-- Frequency and share of each value (null included) of the text columns of employees.
WITH long AS (
    SELECT column_name, level
    FROM (SELECT Attrition, BusinessTravel, Department, EducationField, Gender, JobRole,
                 MaritalStatus, Over18 FROM employees)
         UNPIVOT INCLUDE NULLS (level FOR column_name IN (COLUMNS(*))))
SELECT column_name, level, count(*) AS rows,
       count(*) / (SELECT count(*) FROM employees) AS share
FROM long GROUP BY column_name, level
