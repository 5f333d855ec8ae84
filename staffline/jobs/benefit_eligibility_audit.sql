-- with: current_job_rows
WITH latest AS (
  SELECT DISTINCT EMPLID, EMPL_RCD, PLAN_TYPE, BENEFIT_NBR, COVERAGE_ELECT, BENEFIT_PLAN, DED_CUR
  FROM ps_health_benefit WHERE COBRA_EVENT_ID = 0 AND EFFDT <= DATE '2026-12-31'
  QUALIFY rank() OVER (PARTITION BY EMPLID, EMPL_RCD, PLAN_TYPE, BENEFIT_NBR ORDER BY EFFDT DESC) = 1
), jobs AS (
  SELECT DISTINCT EMPLID, EMPL_RCD, EMPL_STATUS FROM current_job_rows
), running AS (
  SELECT l.*, j.EMPL_STATUS AS job_status FROM latest l LEFT JOIN jobs j USING (EMPLID, EMPL_RCD) WHERE COVERAGE_ELECT = 'E'
), judged AS (
  SELECT r.*, CASE
    WHEN job_status IS NULL THEN 'no_job'
    WHEN job_status IN ('T', 'R', 'D') THEN 'job_ended'
    WHEN EXISTS (SELECT 1 FROM running o WHERE o.EMPLID = r.EMPLID AND o.PLAN_TYPE = r.PLAN_TYPE AND o.EMPL_RCD < r.EMPL_RCD
                 AND o.job_status NOT IN ('T', 'R', 'D')) THEN 'double_cover' END AS finding
  FROM running r
)
SELECT EMPLID, EMPL_RCD, PLAN_TYPE, BENEFIT_NBR, finding, job_status, BENEFIT_PLAN, DED_CUR * 26 AS annual_cost
FROM judged WHERE finding IS NOT NULL
