-- with: job_history_intervals
SELECT CAST(date_trunc('month', d) AS DATE) AS month, DEPTID AS department_id, count(DISTINCT EMPLID) AS people, count(*) AS active_days,
       count_if(ANNUAL_RT IS NULL) AS unpriced_days, coalesce(sum(CAST(ANNUAL_RT AS DOUBLE) / 12 / day(last_day(d))), 0) AS salary_cost
FROM generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY) AS t(d)
JOIN job_history_intervals ON valid_from <= d AND (valid_to IS NULL OR d <= valid_to)
WHERE EMPL_STATUS = 'A'
GROUP BY ALL
