-- Equal-width, right-closed bins centred on the range ends, with the chart bin counts. A
-- value on an edge belongs to the lower bin (index computed in exact arithmetic).
WITH long AS (
    SELECT variable, x::DOUBLE AS x
    FROM (SELECT DistanceFromHome, Age, PercentSalaryHike, TotalWorkingYears,
                 YearsSinceLastPromotion, YearsAtCompany, TrainingTimesLastYear, MonthlyIncome
          FROM employees)
         UNPIVOT (x FOR variable IN (COLUMNS(*)))),
bins AS (SELECT * FROM (VALUES ('DistanceFromHome', 15), ('Age', 25), ('PercentSalaryHike', 15),
                               ('TotalWorkingYears', 40), ('YearsSinceLastPromotion', 40),
                               ('YearsAtCompany', 10), ('TrainingTimesLastYear', 10),
                               ('MonthlyIncome', 40)) v(variable, k)),
range_of AS (SELECT variable, min(x) AS a, max(x) AS b FROM long GROUP BY variable),
edges AS (
    SELECT r.variable, i.i::INTEGER AS bin,
           CASE WHEN r.a = r.b THEN r.a
                ELSE r.a - (r.b - r.a) / (b.k - 1) / 2 + i.i * ((r.b - r.a) / (b.k - 1)) END AS lower,
           CASE WHEN r.a = r.b THEN r.a
                ELSE r.a - (r.b - r.a) / (b.k - 1) / 2 + i.i * ((r.b - r.a) / (b.k - 1))
                     + (r.b - r.a) / (b.k - 1) END AS upper
    FROM range_of r JOIN bins b USING (variable)
    CROSS JOIN range(0, 40) i(i)
    WHERE i.i < CASE WHEN r.a = r.b THEN 1 ELSE b.k END),
placed AS (
    SELECT l.variable,
           CASE WHEN r.a = r.b THEN 0
                ELSE least(greatest(ceil((2.0 * (b.k - 1) * (l.x - r.a) + (r.b - r.a))
                                         / (2.0 * (r.b - r.a)))::INTEGER - 1, 0), b.k - 1) END AS bin
    FROM long l JOIN range_of r USING (variable) JOIN bins b USING (variable))
SELECT e.variable, e.bin, e.lower, e.upper, count(p.bin) AS count
FROM edges e LEFT JOIN placed p USING (variable, bin)
GROUP BY e.variable, e.bin, e.lower, e.upper
