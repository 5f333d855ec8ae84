-- with: employee_roster
-- Total annual salary over active rows.
SELECT CAST(sum(ANNUAL_RT) AS DOUBLE) AS total_salary_cost
FROM employee_roster
WHERE EMPL_STATUS = 'A' AND ANNUAL_RT IS NOT NULL
