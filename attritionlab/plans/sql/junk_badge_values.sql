-- Clock values that are present but not valid times, as stored.
WITH vals AS (
    SELECT 'in' AS side, EmployeeID, c, v
    FROM (UNPIVOT in_time ON COLUMNS(* EXCLUDE (EmployeeID)) INTO NAME c VALUE v)
    UNION ALL
    SELECT 'out', EmployeeID, c, v
    FROM (UNPIVOT out_time ON COLUMNS(* EXCLUDE (EmployeeID)) INTO NAME c VALUE v))
SELECT side, EmployeeID, strptime(substr(c, 2), '%Y_%m_%d')::DATE AS work_date, v AS raw_value
FROM vals
WHERE NOT (regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
           AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
