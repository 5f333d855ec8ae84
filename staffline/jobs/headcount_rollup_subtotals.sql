-- with: employee_roster
-- Active headcount with subtotals by service line, department and gender.
SELECT CAST(3 - grouping(SERVICE_LINE) - grouping(DEPT_NAME) - grouping(GENDER_DESC) AS INTEGER) AS level,
       SERVICE_LINE AS service_line, DEPT_NAME AS department, GENDER_DESC AS gender,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY GROUPING SETS ((SERVICE_LINE, DEPT_NAME, GENDER_DESC), (SERVICE_LINE, DEPT_NAME), (SERVICE_LINE), ())
