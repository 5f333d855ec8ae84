-- with: primary_job_roster_as_of
-- Annual cost of elections in effect at 2026-12-31 per department of the active primary job and category.
WITH d AS (SELECT DISTINCT * FROM ps_health_benefit WHERE EFFDT <= DATE '2026-12-31'),
     cur AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY EMPLID, EMPL_RCD, COBRA_EVENT_ID, PLAN_TYPE, BENEFIT_NBR
                                                  ORDER BY EFFDT DESC) AS rk FROM d) WHERE rk = 1 AND COVERAGE_ELECT = 'E'),
     home AS (SELECT EMPLID, min(DEPT_NAME) AS department FROM primary_job_roster_as_of WHERE EMPL_STATUS = 'A' GROUP BY EMPLID)
SELECT h.department,
       CASE WHEN c.PLAN_TYPE LIKE '1%' THEN 'Medical' WHEN c.PLAN_TYPE LIKE '2%' THEN 'Dental'
            WHEN c.PLAN_TYPE LIKE '3%' THEN 'Vision' WHEN c.PLAN_TYPE LIKE '6%' THEN 'Life Insurance'
            WHEN c.PLAN_TYPE LIKE '7%' THEN 'Disability' ELSE 'Other' END AS benefit_category,
       count(DISTINCT c.EMPLID) AS people,
       CAST(sum(c.DED_CUR * 26) AS DOUBLE) AS annual_cost
FROM cur c JOIN home h ON c.EMPLID = h.EMPLID
GROUP BY 1, 2
