-- Validity intervals from the last sequence of each effective date per job record.
WITH d AS (SELECT DISTINCT * FROM ps_job
           WHERE EMPLID IS NOT NULL AND EMPL_RCD IS NOT NULL AND EFFDT IS NOT NULL AND EFFSEQ IS NOT NULL),
     last_seq AS (SELECT *, row_number() OVER (PARTITION BY EMPLID, EMPL_RCD, EFFDT ORDER BY EFFSEQ DESC) AS rn FROM d),
     kept AS (SELECT * FROM last_seq WHERE rn = 1)
SELECT EMPLID, EMPL_RCD, EFFDT AS valid_from,
       CAST(lead(EFFDT) OVER (PARTITION BY EMPLID, EMPL_RCD ORDER BY EFFDT) - INTERVAL 1 DAY AS DATE) AS valid_to,
       EMPL_STATUS, DEPTID, JOBCODE, LOCATION, ANNUAL_RT
FROM kept
