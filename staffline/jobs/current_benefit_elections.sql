-- Per election key, the distinct row with the latest EFFDT on or before 2026-12-31.
WITH d AS (SELECT DISTINCT * FROM ps_health_benefit WHERE EFFDT <= DATE '2026-12-31'),
     r AS (SELECT *, rank() OVER (PARTITION BY EMPLID, EMPL_RCD, COBRA_EVENT_ID, PLAN_TYPE, BENEFIT_NBR ORDER BY EFFDT DESC) AS rk FROM d)
SELECT EMPLID, EMPL_RCD, PLAN_TYPE, EFFDT, COVERAGE_ELECT, BENEFIT_PLAN, COVRG_CD, DED_CUR
FROM r WHERE rk = 1
