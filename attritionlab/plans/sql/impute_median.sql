-- Null companies-worked and working years replaced by the exact median of the column.
SELECT EmployeeID,
       coalesce(NumCompaniesWorked, (SELECT quantile_cont(NumCompaniesWorked, 0.5) FROM employees))::DOUBLE
           AS NumCompaniesWorked,
       coalesce(TotalWorkingYears, (SELECT quantile_cont(TotalWorkingYears, 0.5) FROM employees))::DOUBLE
           AS TotalWorkingYears
FROM employees
