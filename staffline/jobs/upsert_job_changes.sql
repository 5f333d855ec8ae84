-- Per job key, the row with the latest update, ties to the greatest remaining columns (NULL lowest).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY EMPLID, EMPL_RCD, EFFDT, EFFSEQ ORDER BY LASTUPDDTTM DESC NULLS LAST, EMPL_STATUS DESC NULLS LAST, ACTION DESC NULLS LAST, ACTION_REASON DESC NULLS LAST, DEPTID DESC NULLS LAST, JOBCODE DESC NULLS LAST, LOCATION DESC NULLS LAST, POSITION_NBR DESC NULLS LAST, FULL_PART_TIME DESC NULLS LAST, REG_TEMP DESC NULLS LAST, EMPL_TYPE DESC NULLS LAST, FLSA_STATUS DESC NULLS LAST, COMP_FREQUENCY DESC NULLS LAST, COMPRATE DESC NULLS LAST, ANNUAL_RT DESC NULLS LAST, HOURLY_RT DESC NULLS LAST, STD_HOURS DESC NULLS LAST, GRADE DESC NULLS LAST, SAL_ADMIN_PLAN DESC NULLS LAST, SUPERVISOR_ID DESC NULLS LAST, COMPANY DESC NULLS LAST, BUSINESS_UNIT DESC NULLS LAST) AS rn
  FROM ps_job
  WHERE EMPLID IS NOT NULL AND EMPL_RCD IS NOT NULL AND EFFDT IS NOT NULL AND EFFSEQ IS NOT NULL)
WHERE rn = 1
