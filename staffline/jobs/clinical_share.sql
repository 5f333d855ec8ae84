-- with: employee_roster
-- Clinical share of active people, in percent.
SELECT CASE WHEN count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') = 0 THEN NULL
       ELSE CAST(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A' AND CLINICAL_FLAG = 'Clinical') AS DOUBLE) * 100.0
            / count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') END AS clinical_pct
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
