-- with: employee_roster
-- Pay of active employees with a rate per department, highest total first.
SELECT DEPT_NAME AS department,
       CAST(sum(ANNUAL_RT) AS DOUBLE) / count(ANNUAL_RT) AS avg_annual_salary,
       quantile_cont(CAST(ANNUAL_RT AS DOUBLE), 0.5) AS median_annual_salary,
       CAST(sum(ANNUAL_RT) AS DOUBLE) AS total_salary_cost,
       count(DISTINCT EMPLID) AS employee_count
FROM employee_roster
WHERE EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL
GROUP BY DEPT_NAME
ORDER BY total_salary_cost DESC NULLS LAST
