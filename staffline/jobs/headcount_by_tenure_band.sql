-- with: employee_roster
-- Active headcount per tenure band.
SELECT TENURE_BAND AS tenure_band,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY TENURE_BAND
