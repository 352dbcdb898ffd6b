-- Name, position and Spark type of every column of the seven input tables, with table shape.
WITH counts AS (
    SELECT 'employees' AS table_name, count(*) AS rows FROM employees
    UNION ALL SELECT 'employee_survey', count(*) FROM employee_survey
    UNION ALL SELECT 'manager_survey', count(*) FROM manager_survey
    UNION ALL SELECT 'in_time', count(*) FROM in_time
    UNION ALL SELECT 'out_time', count(*) FROM out_time
    UNION ALL SELECT 'badge_swipes', count(*) FROM badge_swipes
    UNION ALL SELECT 'badge_readers', count(*) FROM badge_readers),
cols AS (
    SELECT table_name, column_name, ordinal_position::INTEGER AS position,
           CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int'
                WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
                ELSE lower(data_type) END AS data_type,
           (count(*) OVER (PARTITION BY table_name))::INTEGER AS columns
    FROM information_schema.columns
    WHERE table_name IN (SELECT table_name FROM counts))
SELECT c.table_name, c.column_name, c.position, c.data_type, n.rows, c.columns
FROM cols c JOIN counts n USING (table_name)
