-- with: current_job_rows
SELECT DISTINCT a.EMPLID, a.COURSE, a.ASSIGN_DT, a.DUE_DT, CAST(DATE '2026-12-31' - a.DUE_DT AS INTEGER) AS days_overdue,
       j.DEPTID AS department_id,
       CASE WHEN EXISTS (
         SELECT 1 FROM ps_jobcode_tbl c
         WHERE c.JOBCODE = j.JOBCODE AND c.EFF_STATUS = 'A'
           AND c.EFFDT = (SELECT max(EFFDT) FROM ps_jobcode_tbl x WHERE x.JOBCODE = c.JOBCODE AND x.EFFDT <= DATE '2026-12-31')
           AND c.JOB_FAMILY IN ('NRS', 'NURS', 'NURSING', 'THR', 'THER', 'THERAPY', 'AID', 'AIDE', 'CLIN', 'CLINICAL')
       ) THEN 'Clinical' ELSE 'Non-Clinical' END AS clinical_flag
FROM ps_trn_assign a
JOIN current_job_rows j ON j.EMPLID = a.EMPLID AND j.EMPL_RCD = 0 AND j.EMPL_STATUS = 'A'
WHERE a.TRAINING_REASON = 'REQ' AND a.DUE_DT < DATE '2026-12-31' AND NOT EXISTS (
  SELECT 1 FROM ps_training t
  WHERE t.EMPLID = a.EMPLID AND t.COURSE = a.COURSE AND t.ATTENDANCE = 'C'
    AND coalesce(t.COURSE_END_DT, t.COURSE_START_DT) BETWEEN a.ASSIGN_DT AND DATE '2026-12-31')
