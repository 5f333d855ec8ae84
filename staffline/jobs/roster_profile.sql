-- with: employee_roster
-- Roster spot check over all rows.
SELECT count(*) AS total_rows,
       count(DISTINCT EMPLID) AS unique_employees,
       count(*) FILTER (WHERE EMPL_STATUS = 'A') AS active,
       count(*) FILTER (WHERE EMPL_STATUS = 'T') AS terminated,
       count(*) FILTER (WHERE CLINICAL_FLAG = 'Clinical') AS clinical,
       count(DISTINCT STATE) AS states,
       count(DISTINCT DEPTID) AS departments
FROM employee_roster
