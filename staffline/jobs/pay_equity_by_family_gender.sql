-- with: employee_roster
-- Mean and median salary and people by job family and gender.
SELECT JOB_FAMILY AS job_family,
       GENDER_DESC AS gender,
       CAST(sum(ANNUAL_RT) AS DOUBLE) / count(ANNUAL_RT) AS avg_annual_salary,
       quantile_cont(CAST(ANNUAL_RT AS DOUBLE), 0.5) AS median_annual_salary,
       count(DISTINCT EMPLID) AS employee_count
FROM employee_roster
WHERE EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL
GROUP BY JOB_FAMILY, GENDER_DESC
