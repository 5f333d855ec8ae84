-- with: employee_roster
-- Distinct active employees.
SELECT count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount
FROM employee_roster
