-- with: employee_roster
-- Exact salary quartiles per pay grade.
SELECT GRADE AS pay_grade,
       quantile_cont(CAST(ANNUAL_RT AS DOUBLE), 0.25) AS p25,
       quantile_cont(CAST(ANNUAL_RT AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(ANNUAL_RT AS DOUBLE), 0.75) AS p75,
       count(*) AS rows
FROM employee_roster
WHERE EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL
GROUP BY GRADE
