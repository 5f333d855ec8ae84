-- Per job record, the distinct rows with the latest (EFFDT, EFFSEQ) on or before 2026-12-31.
WITH d AS (SELECT DISTINCT * FROM ps_job WHERE EFFDT <= DATE '2026-12-31'),
     r AS (SELECT *, rank() OVER (PARTITION BY EMPLID, EMPL_RCD ORDER BY EFFDT DESC, EFFSEQ DESC) AS rk FROM d)
SELECT EMPLID, EMPL_RCD, EFFDT, EFFSEQ, EMPL_STATUS, ACTION, ACTION_REASON, DEPTID, JOBCODE, LOCATION, POSITION_NBR, FULL_PART_TIME, REG_TEMP, EMPL_TYPE, FLSA_STATUS, COMP_FREQUENCY, COMPRATE, ANNUAL_RT, HOURLY_RT, STD_HOURS, GRADE, SAL_ADMIN_PLAN, SUPERVISOR_ID, COMPANY, BUSINESS_UNIT, LASTUPDDTTM
FROM r WHERE rk = 1
