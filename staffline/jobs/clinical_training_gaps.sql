-- with: training_compliance
-- Required training of clinical staff not completed.
SELECT count(*) FILTER (WHERE COMPLETION_STATUS <> 'Completed') AS not_completed,
       count(DISTINCT EMPLID) FILTER (WHERE COMPLETION_STATUS <> 'Completed') AS people_not_completed
FROM training_compliance
WHERE REQUIREMENT_TYPE = 'Required' AND CLINICAL_FLAG = 'Clinical'
