-- with: employee_roster
-- Active headcount, mean tenure of active rows and clinical share per service line.
SELECT SERVICE_LINE AS service_line,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount,
       CAST(sum(TENURE_YEARS) FILTER (WHERE EMPL_STATUS = 'A') AS DOUBLE)
         / nullif(count(TENURE_YEARS) FILTER (WHERE EMPL_STATUS = 'A'), 0) AS avg_tenure_years,
       CAST(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A' AND CLINICAL_FLAG = 'Clinical') AS DOUBLE) * 100.0
         / nullif(count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A'), 0) AS clinical_pct
FROM employee_roster
WHERE EMPL_STATUS IN ('A', 'T', 'L')
GROUP BY SERVICE_LINE
