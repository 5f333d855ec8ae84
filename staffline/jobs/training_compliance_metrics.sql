-- with: training_compliance
-- Required training measures by course title and clinical flag.
SELECT COURSE_TITLE AS course_title, CLINICAL_FLAG AS clinical_flag,
       count(*) AS total_assigned,
       count(*) FILTER (WHERE COMPLETION_STATUS = 'Completed') AS completed,
       count(*) FILTER (WHERE COMPLETION_STATUS <> 'Completed') AS not_completed,
       CAST(count(*) FILTER (WHERE COMPLETION_STATUS = 'Completed') AS DOUBLE) * 100.0 / nullif(count(*), 0) AS compliance_rate,
       count(DISTINCT EMPLID) FILTER (WHERE COMPLETION_STATUS = 'Completed') AS employees_compliant
FROM training_compliance
WHERE REQUIREMENT_TYPE = 'Required'
GROUP BY COURSE_TITLE, CLINICAL_FLAG
