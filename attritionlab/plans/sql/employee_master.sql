-- One clean row per employee in all five sources: HR export, survey ratings (repeats once,
-- nulls filled with the column mode), manager ratings, attendance metrics, filled medians
-- and the age band.
WITH in_long AS (
    SELECT EmployeeID, strptime(substr(c, 2), '%Y_%m_%d')::DATE AS work_date,
           CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(v, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM in_time UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (EmployeeID))))),
out_long AS (
    SELECT EmployeeID, strptime(substr(c, 2), '%Y_%m_%d')::DATE AS work_date,
           CASE WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
                THEN try_strptime(v, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM out_time UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(* EXCLUDE (EmployeeID))))),
working AS (
    SELECT work_date FROM in_long WHERE ts IS NOT NULL
    UNION SELECT work_date FROM out_long WHERE ts IS NOT NULL),
daily AS (
    SELECT EmployeeID, coalesce((epoch(o.ts) - epoch(i.ts)) / 3600.0, 0.0) AS hours
    FROM in_long i JOIN out_long o USING (EmployeeID, work_date)
    WHERE work_date IN (SELECT work_date FROM working)),
metrics AS (
    SELECT EmployeeID, sum(hours) / 52 AS avg_workhours_per_week,
           count(*) FILTER (WHERE hours = 0) AS Num_of_days_off,
           CASE WHEN sum(hours) / 52 / 40 > 1 THEN 1 ELSE 0 END AS overtime
    FROM daily GROUP BY EmployeeID),
s AS (SELECT DISTINCT * FROM employee_survey),
j AS (
    SELECT e.*, s.EnvironmentSatisfaction, s.JobSatisfaction, s.WorkLifeBalance,
           m.JobInvolvement, m.PerformanceRating,
           a.avg_workhours_per_week, a.Num_of_days_off, a.overtime
    FROM employees e JOIN s USING (EmployeeID) JOIN manager_survey m USING (EmployeeID)
    JOIN metrics a USING (EmployeeID)),
env AS (SELECT EnvironmentSatisfaction AS v FROM j WHERE EnvironmentSatisfaction IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, min(EmployeeID) LIMIT 1),
job AS (SELECT JobSatisfaction AS v FROM j WHERE JobSatisfaction IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, min(EmployeeID) LIMIT 1),
wlb AS (SELECT WorkLifeBalance AS v FROM j WHERE WorkLifeBalance IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, min(EmployeeID) LIMIT 1)
SELECT EmployeeID, Age, Attrition, BusinessTravel, Department, DistanceFromHome, Education,
       EducationField, EmployeeCount, Gender, JobLevel, JobRole, MaritalStatus, MonthlyIncome,
       coalesce(NumCompaniesWorked, (SELECT quantile_cont(NumCompaniesWorked, 0.5) FROM j))::DOUBLE
           AS NumCompaniesWorked,
       Over18, PercentSalaryHike, StandardHours, StockOptionLevel,
       coalesce(TotalWorkingYears, (SELECT quantile_cont(TotalWorkingYears, 0.5) FROM j))::DOUBLE
           AS TotalWorkingYears,
       TrainingTimesLastYear, YearsAtCompany, YearsSinceLastPromotion, YearsWithCurrManager,
       coalesce(EnvironmentSatisfaction, (SELECT v FROM env))::INTEGER AS EnvironmentSatisfaction,
       coalesce(JobSatisfaction, (SELECT v FROM job))::INTEGER AS JobSatisfaction,
       coalesce(WorkLifeBalance, (SELECT v FROM wlb))::INTEGER AS WorkLifeBalance,
       JobInvolvement, PerformanceRating, avg_workhours_per_week, Num_of_days_off, overtime,
       CASE WHEN Age <= 30 THEN 'Under_30' WHEN Age <= 40 THEN '31_40'
            WHEN Age <= 50 THEN '41_50' ELSE 'over_50' END AS AgeGroup
FROM j
