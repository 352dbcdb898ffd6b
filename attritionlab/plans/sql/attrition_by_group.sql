-- Attrition rate and mean survey satisfaction per department and job role.
WITH s AS (SELECT DISTINCT * FROM employee_survey)
SELECT e.Department, e.JobRole, count(*) AS employees,
       count(*) FILTER (WHERE e.Attrition = 'Yes') AS leavers,
       count(*) FILTER (WHERE e.Attrition = 'Yes') / count(*) AS attrition_rate,
       avg(s.EnvironmentSatisfaction) AS avg_environment_satisfaction,
       avg(s.JobSatisfaction) AS avg_job_satisfaction
FROM employees e LEFT JOIN s USING (EmployeeID)
GROUP BY e.Department, e.JobRole
