-- with: benefits_summary
-- Benefit measures by category and coverage level, history and leavers included.
SELECT BENEFIT_CATEGORY AS benefit_category, COVERAGE_LEVEL AS coverage_level,
       count(DISTINCT EMPLID) AS enrolled_count,
       CAST(sum(DEDUCTION_PER_PERIOD) AS DOUBLE) / nullif(count(DEDUCTION_PER_PERIOD), 0) AS avg_ee_deduction,
       CAST(sum(ANNUAL_EE_COST) AS DOUBLE) / nullif(count(ANNUAL_EE_COST), 0) AS avg_annual_ee_cost,
       CAST(sum(ANNUAL_EE_COST) AS DOUBLE) AS total_annual_ee_cost
FROM benefits_summary
GROUP BY BENEFIT_CATEGORY, COVERAGE_LEVEL
