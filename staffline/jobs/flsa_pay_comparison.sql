-- with: employee_roster
-- Mean salary and hourly rate per FLSA status.
SELECT FLSA_DESC AS flsa_status,
       CAST(sum(ANNUAL_RT) AS DOUBLE) / count(ANNUAL_RT) AS avg_annual_salary,
       CAST(sum(HOURLY_RT) AS DOUBLE) / nullif(count(HOURLY_RT), 0) AS avg_hourly_rate
FROM employee_roster
WHERE EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL
GROUP BY FLSA_DESC
