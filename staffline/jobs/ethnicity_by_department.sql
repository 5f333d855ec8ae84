-- with: employee_roster
-- Active headcount per department and ethnicity.
SELECT DEPT_NAME AS department, ETHNICITY_DESC AS ethnicity,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY DEPT_NAME, ETHNICITY_DESC
