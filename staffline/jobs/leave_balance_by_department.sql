-- with: leave_balances
-- Available hours at the latest run per department and leave type.
WITH last_run AS (SELECT max(AS_OF_DATE) AS d FROM leave_balances WHERE AS_OF_DATE <= DATE '2026-12-31')
SELECT DEPT_NAME AS department, LEAVE_TYPE AS leave_type,
       count(DISTINCT EMPLID) AS people,
       CAST(sum(AVAILABLE_BALANCE) AS DOUBLE) AS total_hours,
       CAST(sum(AVAILABLE_BALANCE) AS DOUBLE) / nullif(count(AVAILABLE_BALANCE), 0) AS mean_hours
FROM leave_balances
WHERE AS_OF_DATE = (SELECT d FROM last_run)
GROUP BY DEPT_NAME, LEAVE_TYPE
