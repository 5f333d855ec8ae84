-- with: employee_roster
-- Workforce measures by department and state.
SELECT DEPT_NAME AS department, STATE AS state,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount,
       count(DISTINCT EMPLID) AS total_employees,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'T') AS terminated_count,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'L') AS on_leave_count,
       CAST(sum(TENURE_YEARS) FILTER (WHERE EMPL_STATUS = 'A') AS DOUBLE)
         / nullif(count(TENURE_YEARS) FILTER (WHERE EMPL_STATUS = 'A'), 0) AS avg_tenure_years,
       CAST(sum(AGE) FILTER (WHERE EMPL_STATUS = 'A') AS DOUBLE)
         / nullif(count(AGE) FILTER (WHERE EMPL_STATUS = 'A'), 0) AS avg_age,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A' AND CLINICAL_FLAG = 'Clinical') AS clinical_headcount,
       CAST(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A' AND CLINICAL_FLAG = 'Clinical') AS DOUBLE) * 100.0
         / nullif(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A'), 0) AS clinical_pct,
       CAST(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A' AND FULL_PART_TIME = 'F') AS DOUBLE) * 100.0
         / nullif(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A'), 0) AS full_time_pct
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY DEPT_NAME, STATE
