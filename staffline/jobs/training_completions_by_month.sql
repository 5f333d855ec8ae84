-- Distinct completed rows per course and completion month.
WITH d AS (SELECT DISTINCT * FROM ps_training WHERE ATTENDANCE = 'C' AND COURSE_END_DT IS NOT NULL)
SELECT COURSE, CAST(date_trunc('month', COURSE_END_DT) AS DATE) AS month,
       count(*) AS completions, count(DISTINCT EMPLID) AS learners
FROM d
GROUP BY COURSE, date_trunc('month', COURSE_END_DT)
