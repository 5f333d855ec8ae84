-- with: employee_roster
-- Active headcount per work-location state.
SELECT STATE AS state,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY STATE
