-- Department moves per year from consecutive distinct job rows of each record.
WITH d AS (SELECT DISTINCT * FROM ps_job),
     o AS (SELECT EMPLID, EFFDT, DEPTID,
                  lag(DEPTID) OVER (PARTITION BY EMPLID, EMPL_RCD ORDER BY EFFDT, EFFSEQ) AS from_deptid,
                  row_number() OVER (PARTITION BY EMPLID, EMPL_RCD ORDER BY EFFDT, EFFSEQ) AS rn
           FROM d)
SELECT CAST(year(EFFDT) AS INTEGER) AS year, from_deptid, DEPTID AS to_deptid,
       count(*) AS moves, count(DISTINCT EMPLID) AS employees
FROM o
WHERE rn > 1 AND DEPTID IS DISTINCT FROM from_deptid
GROUP BY year(EFFDT), from_deptid, DEPTID
