-- with: training_compliance
-- Completion rate over all required training rows.
SELECT CAST(count(*) FILTER (WHERE COMPLETION_STATUS = 'Completed') AS DOUBLE) * 100.0 / nullif(count(*), 0) AS compliance_rate
FROM training_compliance
WHERE REQUIREMENT_TYPE = 'Required'
