-- Survey rows (repeats once) with null ratings replaced by the column's most frequent value;
-- ties go to the value whose smallest EmployeeID is lowest.
WITH s AS (SELECT DISTINCT * FROM employee_survey),
env AS (SELECT EnvironmentSatisfaction AS v FROM s WHERE EnvironmentSatisfaction IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, min(EmployeeID) LIMIT 1),
job AS (SELECT JobSatisfaction AS v FROM s WHERE JobSatisfaction IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, min(EmployeeID) LIMIT 1),
wlb AS (SELECT WorkLifeBalance AS v FROM s WHERE WorkLifeBalance IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, min(EmployeeID) LIMIT 1)
SELECT EmployeeID,
       coalesce(EnvironmentSatisfaction, (SELECT v FROM env))::INTEGER AS EnvironmentSatisfaction,
       coalesce(JobSatisfaction, (SELECT v FROM job))::INTEGER AS JobSatisfaction,
       coalesce(WorkLifeBalance, (SELECT v FROM wlb))::INTEGER AS WorkLifeBalance
FROM s
