-- with: roster_month_ends
-- Active headcount per department at each month end of 2026.
SELECT CAST(date_trunc('month', SNAPSHOT_DATE) AS DATE) AS month, DEPT_NAME AS department,
       count(DISTINCT EMPLID) FILTER (WHERE EMPL_STATUS = 'A') AS headcount
FROM roster_month_ends
GROUP BY SNAPSHOT_DATE, DEPT_NAME
