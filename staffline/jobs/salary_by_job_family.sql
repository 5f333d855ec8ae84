-- with: employee_roster
-- Mean and median salary and people per job family, highest mean first.
SELECT JOB_FAMILY AS job_family,
       CAST(sum(ANNUAL_RT) AS DOUBLE) / count(ANNUAL_RT) AS avg_annual_salary,
       quantile_cont(CAST(ANNUAL_RT AS DOUBLE), 0.5) AS median_annual_salary,
       count(DISTINCT EMPLID) AS employee_count
FROM employee_roster
WHERE EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL
GROUP BY JOB_FAMILY
ORDER BY avg_annual_salary DESC NULLS LAST
