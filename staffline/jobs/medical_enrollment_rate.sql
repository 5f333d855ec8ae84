-- with: employee_roster, benefits_summary
-- Active people with an elected medical plan as a share of active people.
WITH active AS (SELECT DISTINCT EMPLID FROM employee_roster WHERE EMPL_STATUS = 'A'),
     medical AS (SELECT DISTINCT EMPLID FROM benefits_summary WHERE BENEFIT_CATEGORY = 'Medical')
SELECT count(*) AS active_people,
       count(m.EMPLID) AS enrolled_people,
       CASE WHEN count(*) = 0 THEN NULL ELSE CAST(count(m.EMPLID) AS DOUBLE) * 100.0 / count(*) END AS enrollment_rate
FROM active a LEFT JOIN medical m ON a.EMPLID = m.EMPLID
