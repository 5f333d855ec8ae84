-- with: employee_roster
-- Share of people in scope who are terminated, per department, highest first.
SELECT DEPT_NAME AS department,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'T') AS terminated_count,
       count(DISTINCT EMPLID) AS total_employees,
       CAST(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'T') AS DOUBLE) * 100.0
         / nullif(count(DISTINCT EMPLID), 0) AS turnover_pct
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY DEPT_NAME
ORDER BY turnover_pct DESC NULLS LAST
