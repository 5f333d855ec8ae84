-- Rows of each extract before and after removing exact repeats.
SELECT 'ps_job' AS table_name, (SELECT count(*) FROM ps_job) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_job)) AS rows_out
UNION ALL
SELECT 'ps_employment' AS table_name, (SELECT count(*) FROM ps_employment) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_employment)) AS rows_out
UNION ALL
SELECT 'ps_person' AS table_name, (SELECT count(*) FROM ps_person) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_person)) AS rows_out
UNION ALL
SELECT 'ps_names' AS table_name, (SELECT count(*) FROM ps_names) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_names)) AS rows_out
UNION ALL
SELECT 'ps_pers_data_effdt' AS table_name, (SELECT count(*) FROM ps_pers_data_effdt) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_pers_data_effdt)) AS rows_out
UNION ALL
SELECT 'ps_divers_ethnic' AS table_name, (SELECT count(*) FROM ps_divers_ethnic) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_divers_ethnic)) AS rows_out
UNION ALL
SELECT 'ps_dept_tbl' AS table_name, (SELECT count(*) FROM ps_dept_tbl) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_dept_tbl)) AS rows_out
UNION ALL
SELECT 'ps_location_tbl' AS table_name, (SELECT count(*) FROM ps_location_tbl) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_location_tbl)) AS rows_out
UNION ALL
SELECT 'ps_jobcode_tbl' AS table_name, (SELECT count(*) FROM ps_jobcode_tbl) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_jobcode_tbl)) AS rows_out
UNION ALL
SELECT 'ps_health_benefit' AS table_name, (SELECT count(*) FROM ps_health_benefit) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_health_benefit)) AS rows_out
UNION ALL
SELECT 'ps_leave_accrual' AS table_name, (SELECT count(*) FROM ps_leave_accrual) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_leave_accrual)) AS rows_out
UNION ALL
SELECT 'ps_training' AS table_name, (SELECT count(*) FROM ps_training) AS rows_in, (SELECT count(*) FROM (SELECT DISTINCT * FROM ps_training)) AS rows_out
