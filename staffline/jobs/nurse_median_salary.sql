-- with: employee_roster
-- Exact median salary of the nursing families.
SELECT quantile_cont(CAST(ANNUAL_RT AS DOUBLE), 0.5) AS median_annual_salary
FROM employee_roster
WHERE EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL
  AND JOB_FAMILY IN ('NRS', 'NURS', 'NURSING')
