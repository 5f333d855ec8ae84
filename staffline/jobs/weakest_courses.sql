-- with: training_compliance
-- Course titles by completion rate, lowest first.
SELECT COURSE_TITLE AS course_title, CAST(count(*) FILTER (WHERE COMPLETION_STATUS = 'Completed') AS DOUBLE) * 100.0 / nullif(count(*), 0) AS compliance_rate
FROM training_compliance
WHERE REQUIREMENT_TYPE = 'Required'
GROUP BY COURSE_TITLE
ORDER BY compliance_rate ASC NULLS FIRST
