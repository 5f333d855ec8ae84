-- Job rows breaking a row rule, with the first rule broken.
SELECT * FROM (
  SELECT *, CASE WHEN EMPLID IS NULL OR EMPL_RCD IS NULL OR EFFDT IS NULL OR EFFSEQ IS NULL THEN 'null_key'
                 WHEN EMPL_STATUS IS NULL OR EMPL_STATUS NOT IN ('A', 'T', 'L', 'P', 'R', 'S', 'W', 'D') THEN 'unknown_status'
                 WHEN DEPTID IS NULL OR trim(DEPTID, ' ') = '' THEN 'missing_deptid' END AS QUARANTINE_REASON
  FROM ps_job)
WHERE QUARANTINE_REASON IS NOT NULL
