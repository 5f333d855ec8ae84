-- with: training_compliance
-- Completion rate, completions and non-completions per course title, lowest rate first.
SELECT COURSE_TITLE AS course_title, CAST(count(*) FILTER (WHERE COMPLETION_STATUS = 'Completed') AS DOUBLE) * 100.0 / nullif(count(*), 0) AS compliance_rate,
       count(*) FILTER (WHERE COMPLETION_STATUS = 'Completed') AS completed,
       count(*) FILTER (WHERE COMPLETION_STATUS <> 'Completed') AS not_completed
FROM training_compliance
WHERE REQUIREMENT_TYPE = 'Required'
GROUP BY COURSE_TITLE
ORDER BY compliance_rate ASC NULLS FIRST
