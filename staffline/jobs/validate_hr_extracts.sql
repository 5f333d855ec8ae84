-- Null keys, repeated rows and duplicate keys per extract.
SELECT 'ps_job' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE EMPLID IS NULL OR EMPL_RCD IS NULL OR EFFDT IS NULL OR EFFSEQ IS NULL) AS bad_rows FROM ps_job
UNION ALL SELECT 'ps_job', 'repeated_row', (SELECT count(*) FROM ps_job) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_job))
UNION ALL SELECT 'ps_job', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_job WHERE EMPLID IS NOT NULL AND EMPL_RCD IS NOT NULL AND EFFDT IS NOT NULL AND EFFSEQ IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT EMPLID, EMPL_RCD, EFFDT, EFFSEQ FROM ps_job WHERE EMPLID IS NOT NULL AND EMPL_RCD IS NOT NULL AND EFFDT IS NOT NULL AND EFFSEQ IS NOT NULL))
UNION ALL
SELECT 'ps_employment' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE EMPLID IS NULL OR EMPL_RCD IS NULL) AS bad_rows FROM ps_employment
UNION ALL SELECT 'ps_employment', 'repeated_row', (SELECT count(*) FROM ps_employment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_employment))
UNION ALL SELECT 'ps_employment', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_employment WHERE EMPLID IS NOT NULL AND EMPL_RCD IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT EMPLID, EMPL_RCD FROM ps_employment WHERE EMPLID IS NOT NULL AND EMPL_RCD IS NOT NULL))
UNION ALL
SELECT 'ps_person' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE EMPLID IS NULL) AS bad_rows FROM ps_person
UNION ALL SELECT 'ps_person', 'repeated_row', (SELECT count(*) FROM ps_person) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_person))
UNION ALL SELECT 'ps_person', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_person WHERE EMPLID IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT EMPLID FROM ps_person WHERE EMPLID IS NOT NULL))
UNION ALL
SELECT 'ps_names' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE EMPLID IS NULL OR NAME_TYPE IS NULL OR EFFDT IS NULL) AS bad_rows FROM ps_names
UNION ALL SELECT 'ps_names', 'repeated_row', (SELECT count(*) FROM ps_names) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_names))
UNION ALL SELECT 'ps_names', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_names WHERE EMPLID IS NOT NULL AND NAME_TYPE IS NOT NULL AND EFFDT IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT EMPLID, NAME_TYPE, EFFDT FROM ps_names WHERE EMPLID IS NOT NULL AND NAME_TYPE IS NOT NULL AND EFFDT IS NOT NULL))
UNION ALL
SELECT 'ps_pers_data_effdt' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE EMPLID IS NULL OR EFFDT IS NULL) AS bad_rows FROM ps_pers_data_effdt
UNION ALL SELECT 'ps_pers_data_effdt', 'repeated_row', (SELECT count(*) FROM ps_pers_data_effdt) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_pers_data_effdt))
UNION ALL SELECT 'ps_pers_data_effdt', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_pers_data_effdt WHERE EMPLID IS NOT NULL AND EFFDT IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT EMPLID, EFFDT FROM ps_pers_data_effdt WHERE EMPLID IS NOT NULL AND EFFDT IS NOT NULL))
UNION ALL
SELECT 'ps_divers_ethnic' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE EMPLID IS NULL OR ETHNIC_GRP_CD IS NULL OR PRIMARY_INDICATOR IS NULL) AS bad_rows FROM ps_divers_ethnic
UNION ALL SELECT 'ps_divers_ethnic', 'repeated_row', (SELECT count(*) FROM ps_divers_ethnic) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_divers_ethnic))
UNION ALL SELECT 'ps_divers_ethnic', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_divers_ethnic WHERE EMPLID IS NOT NULL AND ETHNIC_GRP_CD IS NOT NULL AND PRIMARY_INDICATOR IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT EMPLID, ETHNIC_GRP_CD, PRIMARY_INDICATOR FROM ps_divers_ethnic WHERE EMPLID IS NOT NULL AND ETHNIC_GRP_CD IS NOT NULL AND PRIMARY_INDICATOR IS NOT NULL))
UNION ALL
SELECT 'ps_dept_tbl' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE SETID IS NULL OR DEPTID IS NULL OR EFFDT IS NULL) AS bad_rows FROM ps_dept_tbl
UNION ALL SELECT 'ps_dept_tbl', 'repeated_row', (SELECT count(*) FROM ps_dept_tbl) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_dept_tbl))
UNION ALL SELECT 'ps_dept_tbl', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_dept_tbl WHERE SETID IS NOT NULL AND DEPTID IS NOT NULL AND EFFDT IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT SETID, DEPTID, EFFDT FROM ps_dept_tbl WHERE SETID IS NOT NULL AND DEPTID IS NOT NULL AND EFFDT IS NOT NULL))
UNION ALL
SELECT 'ps_location_tbl' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE SETID IS NULL OR LOCATION IS NULL OR EFFDT IS NULL) AS bad_rows FROM ps_location_tbl
UNION ALL SELECT 'ps_location_tbl', 'repeated_row', (SELECT count(*) FROM ps_location_tbl) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_location_tbl))
UNION ALL SELECT 'ps_location_tbl', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_location_tbl WHERE SETID IS NOT NULL AND LOCATION IS NOT NULL AND EFFDT IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT SETID, LOCATION, EFFDT FROM ps_location_tbl WHERE SETID IS NOT NULL AND LOCATION IS NOT NULL AND EFFDT IS NOT NULL))
UNION ALL
SELECT 'ps_jobcode_tbl' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE SETID IS NULL OR JOBCODE IS NULL OR EFFDT IS NULL) AS bad_rows FROM ps_jobcode_tbl
UNION ALL SELECT 'ps_jobcode_tbl', 'repeated_row', (SELECT count(*) FROM ps_jobcode_tbl) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_jobcode_tbl))
UNION ALL SELECT 'ps_jobcode_tbl', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_jobcode_tbl WHERE SETID IS NOT NULL AND JOBCODE IS NOT NULL AND EFFDT IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT SETID, JOBCODE, EFFDT FROM ps_jobcode_tbl WHERE SETID IS NOT NULL AND JOBCODE IS NOT NULL AND EFFDT IS NOT NULL))
UNION ALL
SELECT 'ps_health_benefit' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE EMPLID IS NULL OR EMPL_RCD IS NULL OR COBRA_EVENT_ID IS NULL OR PLAN_TYPE IS NULL OR BENEFIT_NBR IS NULL OR EFFDT IS NULL) AS bad_rows FROM ps_health_benefit
UNION ALL SELECT 'ps_health_benefit', 'repeated_row', (SELECT count(*) FROM ps_health_benefit) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_health_benefit))
UNION ALL SELECT 'ps_health_benefit', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_health_benefit WHERE EMPLID IS NOT NULL AND EMPL_RCD IS NOT NULL AND COBRA_EVENT_ID IS NOT NULL AND PLAN_TYPE IS NOT NULL AND BENEFIT_NBR IS NOT NULL AND EFFDT IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT EMPLID, EMPL_RCD, COBRA_EVENT_ID, PLAN_TYPE, BENEFIT_NBR, EFFDT FROM ps_health_benefit WHERE EMPLID IS NOT NULL AND EMPL_RCD IS NOT NULL AND COBRA_EVENT_ID IS NOT NULL AND PLAN_TYPE IS NOT NULL AND BENEFIT_NBR IS NOT NULL AND EFFDT IS NOT NULL))
UNION ALL
SELECT 'ps_leave_accrual' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE EMPLID IS NULL OR PLAN_TYPE IS NULL OR ACCRUAL_PROC_DT IS NULL) AS bad_rows FROM ps_leave_accrual
UNION ALL SELECT 'ps_leave_accrual', 'repeated_row', (SELECT count(*) FROM ps_leave_accrual) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_leave_accrual))
UNION ALL SELECT 'ps_leave_accrual', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_leave_accrual WHERE EMPLID IS NOT NULL AND PLAN_TYPE IS NOT NULL AND ACCRUAL_PROC_DT IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT EMPLID, PLAN_TYPE, ACCRUAL_PROC_DT FROM ps_leave_accrual WHERE EMPLID IS NOT NULL AND PLAN_TYPE IS NOT NULL AND ACCRUAL_PROC_DT IS NOT NULL))
UNION ALL
SELECT 'ps_training' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE EMPLID IS NULL OR COURSE IS NULL OR COURSE_START_DT IS NULL OR SESSION_NBR IS NULL) AS bad_rows FROM ps_training
UNION ALL SELECT 'ps_training', 'repeated_row', (SELECT count(*) FROM ps_training) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_training))
UNION ALL SELECT 'ps_training', 'duplicate_key', (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_training WHERE EMPLID IS NOT NULL AND COURSE IS NOT NULL AND COURSE_START_DT IS NOT NULL AND SESSION_NBR IS NOT NULL))
                                       - (SELECT count(*) FROM (SELECT DISTINCT EMPLID, COURSE, COURSE_START_DT, SESSION_NBR FROM ps_training WHERE EMPLID IS NOT NULL AND COURSE IS NOT NULL AND COURSE_START_DT IS NOT NULL AND SESSION_NBR IS NOT NULL))
