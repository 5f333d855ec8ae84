-- with: employee_roster, benefits_summary
-- Per department with active people and per benefit category: active people enrolled.
WITH active AS (SELECT DISTINCT DEPT_NAME, EMPLID FROM employee_roster WHERE EMPL_STATUS = 'A'),
     depts AS (SELECT DEPT_NAME, count(*) AS active_people FROM active GROUP BY DEPT_NAME),
     cats AS (SELECT * FROM (VALUES ('Medical'), ('Dental'), ('Vision'), ('Life Insurance'), ('Disability'), ('Other')) t(benefit_category)),
     enrolled AS (SELECT DISTINCT EMPLID, BENEFIT_CATEGORY FROM benefits_summary),
     hits AS (SELECT a.DEPT_NAME, e.BENEFIT_CATEGORY, count(DISTINCT a.EMPLID) AS n
              FROM active a JOIN enrolled e ON a.EMPLID = e.EMPLID GROUP BY a.DEPT_NAME, e.BENEFIT_CATEGORY)
SELECT d.DEPT_NAME AS department, c.benefit_category, d.active_people,
       coalesce(h.n, 0) AS enrolled_people,
       CAST(coalesce(h.n, 0) AS DOUBLE) * 100.0 / d.active_people AS enrollment_rate
FROM depts d CROSS JOIN cats c
LEFT JOIN hits h ON h.DEPT_NAME IS NOT DISTINCT FROM d.DEPT_NAME AND h.BENEFIT_CATEGORY = c.benefit_category
