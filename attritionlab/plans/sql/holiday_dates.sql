-- Dates whose column holds no valid 'YYYY-MM-DD HH:MM:SS' time in either clock table.
WITH cols AS (
    SELECT column_name AS c FROM information_schema.columns
    WHERE table_name IN ('in_time', 'out_time') AND column_name <> 'EmployeeID'),
vals AS (
    SELECT c, v FROM (UNPIVOT in_time ON COLUMNS(* EXCLUDE (EmployeeID)) INTO NAME c VALUE v)
    UNION ALL
    SELECT c, v FROM (UNPIVOT out_time ON COLUMNS(* EXCLUDE (EmployeeID)) INTO NAME c VALUE v)),
valid AS (
    SELECT DISTINCT c FROM vals
    WHERE regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
      AND try_strptime(v, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT DISTINCT strptime(substr(c, 2), '%Y_%m_%d')::DATE AS holiday
FROM cols WHERE c NOT IN (SELECT c FROM valid)
