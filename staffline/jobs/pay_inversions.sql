WITH latest AS (
    SELECT DISTINCT EMPLID, DEPTID, JOBCODE, ANNUAL_RT, EMPL_STATUS,
           rank() OVER (PARTITION BY EMPLID ORDER BY EFFDT DESC, EFFSEQ DESC) AS place
    FROM ps_job WHERE EMPL_RCD = 0 AND EFFDT <= DATE '2026-12-31'
), people AS (
    SELECT DISTINCT j.EMPLID, j.DEPTID, j.JOBCODE, e.HIRE_DT, j.ANNUAL_RT
    FROM latest j JOIN ps_employment e ON e.EMPLID = j.EMPLID AND e.EMPL_RCD = 0
    WHERE j.place = 1 AND j.EMPL_STATUS = 'A' AND j.JOBCODE IS NOT NULL AND j.ANNUAL_RT IS NOT NULL AND e.HIRE_DT IS NOT NULL
)
SELECT p.EMPLID, p.DEPTID AS department_id, p.JOBCODE, p.HIRE_DT, p.ANNUAL_RT, count(*) AS overtaken_by, max(c.ANNUAL_RT) AS highest_pay
FROM people p JOIN people c ON c.JOBCODE = p.JOBCODE AND c.HIRE_DT > p.HIRE_DT AND c.ANNUAL_RT > p.ANNUAL_RT
GROUP BY ALL
