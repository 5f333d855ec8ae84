-- with: employee_roster
-- Clinical workforce by department and employment type, largest headcount first.
SELECT DEPT_NAME AS department, FULL_PART_TIME_DESC AS employment_type,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount,
       count(DISTINCT EMPLID) AS total_employees,
       CAST(sum(TENURE_YEARS) FILTER (WHERE EMPL_STATUS = 'A') AS DOUBLE)
         / nullif(count(TENURE_YEARS) FILTER (WHERE EMPL_STATUS = 'A'), 0) AS avg_tenure_years,
       CAST(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A' AND FULL_PART_TIME = 'F') AS DOUBLE) * 100.0
         / nullif(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A'), 0) AS full_time_pct
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L') AND CLINICAL_FLAG = 'Clinical'
GROUP BY DEPT_NAME, FULL_PART_TIME_DESC
ORDER BY headcount DESC NULLS LAST, department ASC NULLS FIRST
