-- with: employee_roster
-- Employees on more than one roster row.
SELECT EMPLID, count(*) AS roster_rows
FROM employee_roster
GROUP BY EMPLID
HAVING count(*) > 1
