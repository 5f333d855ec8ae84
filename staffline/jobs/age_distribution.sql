-- with: employee_roster
-- Active headcount per age band.
SELECT AGE_BAND AS age_band,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY AGE_BAND
