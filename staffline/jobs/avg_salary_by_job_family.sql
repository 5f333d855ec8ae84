-- with: employee_roster
-- Mean annual salary per job family.
SELECT JOB_FAMILY AS job_family,
       CAST(sum(ANNUAL_RT) AS DOUBLE) / count(ANNUAL_RT) AS avg_annual_salary
FROM employee_roster
WHERE EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL
GROUP BY JOB_FAMILY
