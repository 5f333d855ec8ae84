-- with: employee_roster
-- People active, terminated or on leave by hire year, and the active ones among them.
SELECT CAST(year(HIRE_DT) AS INTEGER) AS hire_year,
       count(DISTINCT EMPLID) AS total_employees,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY year(HIRE_DT)
ORDER BY hire_year ASC NULLS FIRST
