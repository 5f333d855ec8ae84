-- Codes on job rows that no lookup row defines.
SELECT 'DEPTID' AS code_type, DEPTID AS code, count(*) AS job_rows, count(DISTINCT EMPLID) AS employees
FROM ps_job WHERE DEPTID IS NOT NULL AND DEPTID NOT IN (SELECT DEPTID FROM ps_dept_tbl WHERE DEPTID IS NOT NULL)
GROUP BY DEPTID
UNION ALL
SELECT 'JOBCODE', JOBCODE, count(*), count(DISTINCT EMPLID)
FROM ps_job WHERE JOBCODE IS NOT NULL AND JOBCODE NOT IN (SELECT JOBCODE FROM ps_jobcode_tbl WHERE JOBCODE IS NOT NULL)
GROUP BY JOBCODE
UNION ALL
SELECT 'LOCATION', LOCATION, count(*), count(DISTINCT EMPLID)
FROM ps_job WHERE LOCATION IS NOT NULL AND LOCATION NOT IN (SELECT LOCATION FROM ps_location_tbl WHERE LOCATION IS NOT NULL)
GROUP BY LOCATION
