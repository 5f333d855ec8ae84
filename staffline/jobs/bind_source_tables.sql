-- Logical HR table names bound to the first candidate table present (case-insensitive).
WITH candidates(logical_name, rank, candidate) AS (VALUES
  ('ps_job', 1, 'PS_JOB'), ('ps_job', 2, 'PSJOB'), ('ps_job', 3, 'PS_JOB_DATA'), ('ps_job', 4, 'JOB_DATA'),
  ('ps_person', 1, 'PS_PERSON'), ('ps_person', 2, 'PS_PERSONAL_DATA'), ('ps_person', 3, 'PERSONAL_DATA'),
  ('ps_names', 1, 'PS_NAMES'), ('ps_names', 2, 'PS_PERSON_NAME'), ('ps_names', 3, 'PERSON_NAME'), ('ps_names', 4, 'PS_NAME'),
  ('ps_pers_data_effdt', 1, 'PS_PERS_DATA_EFFDT'), ('ps_pers_data_effdt', 2, 'PERS_DATA_EFFDT'),
  ('ps_pers_data_effdt', 3, 'PS_PERSONAL_DATA'),
  ('ps_employment', 1, 'PS_EMPLOYMENT'), ('ps_employment', 2, 'EMPLOYMENT'), ('ps_employment', 3, 'PS_PER_ORG_INST'),
  ('ps_dept_tbl', 1, 'PS_DEPT_TBL'), ('ps_dept_tbl', 2, 'DEPT_TBL'), ('ps_dept_tbl', 3, 'DEPARTMENT'),
  ('ps_location_tbl', 1, 'PS_LOCATION_TBL'), ('ps_location_tbl', 2, 'LOCATION_TBL'), ('ps_location_tbl', 3, 'LOCATION'),
  ('ps_jobcode_tbl', 1, 'PS_JOBCODE_TBL'), ('ps_jobcode_tbl', 2, 'JOBCODE_TBL'), ('ps_jobcode_tbl', 3, 'JOB_CODE'),
  ('ps_divers_ethnic', 1, 'PS_DIVERS_ETHNIC'), ('ps_divers_ethnic', 2, 'DIVERS_ETHNIC'), ('ps_divers_ethnic', 3, 'DIVERSITY'),
  ('ps_compensation', 1, 'PS_COMPENSATION'), ('ps_compensation', 2, 'COMPENSATION'),
  ('ps_health_benefit', 1, 'PS_HEALTH_BENEFIT'), ('ps_health_benefit', 2, 'HEALTH_BENEFIT'),
  ('ps_savings_plan', 1, 'PS_SAVINGS_PLAN'), ('ps_savings_plan', 2, 'SAVINGS_PLAN'),
  ('ps_leave_accrual', 1, 'PS_LEAVE_ACCRUAL'), ('ps_leave_accrual', 2, 'LEAVE_ACCRUAL'),
  ('ps_training', 1, 'PS_TRAINING'), ('ps_training', 2, 'TRAINING'), ('ps_training', 3, 'PS_LM_CI_LRNHIST'),
  ('ps_email_addresses', 1, 'PS_EMAIL_ADDRESSES'), ('ps_email_addresses', 2, 'EMAIL_ADDRESSES'),
  ('ps_actn_reason_tbl', 1, 'PS_ACTN_REASON_TBL'), ('ps_actn_reason_tbl', 2, 'ACTN_REASON_TBL'),
  ('tl_rptd_time', 1, 'TL_RPTD_TIME'), ('tl_rptd_time', 2, 'RPTD_TIME'), ('tl_rptd_time', 3, 'TIME_REPORTING'),
  ('tl_payable_time', 1, 'TL_PAYABLE_TIME'), ('tl_payable_time', 2, 'PAYABLE_TIME')),
present AS (SELECT DISTINCT table_name FROM information_schema.tables),
hits AS (SELECT c.logical_name, p.table_name AS physical_name,
                row_number() OVER (PARTITION BY c.logical_name ORDER BY c.rank) AS rn
         FROM candidates c JOIN present p ON upper(p.table_name) = c.candidate)
SELECT logical_name, physical_name FROM hits WHERE rn = 1
