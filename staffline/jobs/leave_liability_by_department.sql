-- with: primary_job_roster_as_of
-- Latest leave balances at 2026-12-31 valued at each active person's hourly rate, per department and leave type.
WITH d AS (SELECT DISTINCT * FROM ps_leave_accrual WHERE ACCRUAL_PROC_DT <= DATE '2026-12-31'),
     latest AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EMPLID, PLAN_TYPE ORDER BY ACCRUAL_PROC_DT DESC) AS rk
                               FROM d) WHERE rk = 1),
     rated AS (SELECT EMPLID, DEPT_NAME,
                      coalesce(CAST(HOURLY_RT AS DOUBLE),
                               CAST(ANNUAL_RT AS DOUBLE) / (CASE WHEN STD_HOURS > 0 THEN CAST(STD_HOURS AS DOUBLE) END * 52.0)) AS rate
               FROM primary_job_roster_as_of WHERE EMPL_STATUS = 'A'),
     people AS (SELECT EMPLID, DEPT_NAME AS department, rate FROM (
                  SELECT *, row_number() OVER (PARTITION BY EMPLID ORDER BY DEPT_NAME ASC NULLS LAST, rate ASC NULLS FIRST) AS rn
                  FROM rated) WHERE rn = 1)
SELECT p.department, l.BENEFIT_PLAN AS leave_type,
       count(DISTINCT l.EMPLID) AS people,
       CAST(sum(CAST(coalesce(l.HRS_CARRIED_OVER, 0) + coalesce(l.HRS_EARNED_YTD, 0) - coalesce(l.HRS_TAKEN_YTD, 0)
                     + coalesce(l.HRS_ADJUSTED_YTD, 0) AS DECIMAL(14,2))) AS DOUBLE) AS available_hours,
       sum(CAST(CAST(coalesce(l.HRS_CARRIED_OVER, 0) + coalesce(l.HRS_EARNED_YTD, 0) - coalesce(l.HRS_TAKEN_YTD, 0)
                     + coalesce(l.HRS_ADJUSTED_YTD, 0) AS DECIMAL(14,2)) AS DOUBLE) * p.rate) AS liability
FROM latest l JOIN people p ON l.EMPLID = p.EMPLID
GROUP BY p.department, l.BENEFIT_PLAN
