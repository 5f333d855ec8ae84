-- Hires per hire year and the share retained one, two and five years after hire.
WITH e AS (SELECT DISTINCT * FROM ps_employment WHERE HIRE_DT IS NOT NULL)
SELECT CAST(year(HIRE_DT) AS INTEGER) AS cohort_year, count(*) AS hires,
  CASE WHEN max(HIRE_DT + INTERVAL 1 YEAR) <= DATE '2026-12-31' THEN
    CAST(count(*) FILTER (WHERE TERMINATION_DT IS NULL OR TERMINATION_DT > HIRE_DT + INTERVAL 1 YEAR) AS DOUBLE) * 100.0 / count(*) END AS retained_1y,
  CASE WHEN max(HIRE_DT + INTERVAL 2 YEAR) <= DATE '2026-12-31' THEN
    CAST(count(*) FILTER (WHERE TERMINATION_DT IS NULL OR TERMINATION_DT > HIRE_DT + INTERVAL 2 YEAR) AS DOUBLE) * 100.0 / count(*) END AS retained_2y,
  CASE WHEN max(HIRE_DT + INTERVAL 5 YEAR) <= DATE '2026-12-31' THEN
    CAST(count(*) FILTER (WHERE TERMINATION_DT IS NULL OR TERMINATION_DT > HIRE_DT + INTERVAL 5 YEAR) AS DOUBLE) * 100.0 / count(*) END AS retained_5y
FROM e
GROUP BY year(HIRE_DT)
