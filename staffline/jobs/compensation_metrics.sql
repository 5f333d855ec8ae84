-- with: employee_roster
-- Compensation measures by job family and gender.
SELECT JOB_FAMILY AS job_family,
       GENDER_DESC AS gender,
       CAST(sum(ANNUAL_RT) AS DOUBLE) / count(ANNUAL_RT) AS avg_annual_salary,
       quantile_cont(CAST(ANNUAL_RT AS DOUBLE), 0.5) AS median_annual_salary,
       CAST(min(ANNUAL_RT) AS DOUBLE) AS min_salary,
       CAST(max(ANNUAL_RT) AS DOUBLE) AS max_salary,
       CAST(sum(ANNUAL_RT) AS DOUBLE) AS total_salary_cost,
       CAST(sum(HOURLY_RT) AS DOUBLE) / nullif(count(HOURLY_RT), 0) AS avg_hourly_rate,
       count(DISTINCT EMPLID) AS employee_count
FROM employee_roster
WHERE EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL
GROUP BY JOB_FAMILY, GENDER_DESC
