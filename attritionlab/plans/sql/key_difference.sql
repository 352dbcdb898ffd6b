-- Keys present in one HR source and missing from another, for every ordered pair.
WITH k AS (
    SELECT DISTINCT 'employees' AS t, EmployeeID FROM employees WHERE EmployeeID IS NOT NULL
    UNION SELECT 'employee_survey', EmployeeID FROM employee_survey WHERE EmployeeID IS NOT NULL
    UNION SELECT 'manager_survey', EmployeeID FROM manager_survey WHERE EmployeeID IS NOT NULL
    UNION SELECT 'in_time', EmployeeID FROM in_time WHERE EmployeeID IS NOT NULL
    UNION SELECT 'out_time', EmployeeID FROM out_time WHERE EmployeeID IS NOT NULL),
names AS (SELECT * FROM (VALUES ('employees'), ('employee_survey'), ('manager_survey'),
                                ('in_time'), ('out_time')) v(t))
SELECT a.t AS from_table, b.t AS to_table, a.EmployeeID
FROM k a CROSS JOIN names b
WHERE a.t <> b.t
  AND NOT EXISTS (SELECT 1 FROM k x WHERE x.t = b.t AND x.EmployeeID = a.EmployeeID)
