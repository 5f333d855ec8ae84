-- Job records whose state differs between 2025-12-31 and 2026-12-31.
WITH d AS (SELECT DISTINCT * FROM ps_job),
     a AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EMPLID, EMPL_RCD ORDER BY EFFDT DESC, EFFSEQ DESC) rk
                          FROM d WHERE EFFDT <= DATE '2025-12-31') WHERE rk = 1),
     b AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EMPLID, EMPL_RCD ORDER BY EFFDT DESC, EFFSEQ DESC) rk
                          FROM d WHERE EFFDT <= DATE '2026-12-31') WHERE rk = 1),
     j AS (SELECT coalesce(a.EMPLID, b.EMPLID) AS EMPLID, coalesce(a.EMPL_RCD, b.EMPL_RCD) AS EMPL_RCD,
                  CASE WHEN a.EMPLID IS NULL THEN 'new'
                       WHEN b.EMPLID IS NULL THEN 'gone'
                       WHEN a.EMPL_STATUS IS DISTINCT FROM b.EMPL_STATUS THEN 'status'
                       WHEN a.DEPTID IS DISTINCT FROM b.DEPTID THEN 'transfer'
                       WHEN a.JOBCODE IS DISTINCT FROM b.JOBCODE THEN 'job'
                       WHEN a.ANNUAL_RT IS DISTINCT FROM b.ANNUAL_RT THEN 'pay' END AS change,
                  a.EMPL_STATUS AS status_d1, b.EMPL_STATUS AS status_d2, a.DEPTID AS deptid_d1, b.DEPTID AS deptid_d2
           FROM a FULL OUTER JOIN b ON a.EMPLID = b.EMPLID AND a.EMPL_RCD = b.EMPL_RCD)
SELECT * FROM j WHERE change IS NOT NULL
