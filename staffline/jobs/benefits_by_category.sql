-- with: benefits_summary
-- Enrolled people and mean deduction per benefit category.
SELECT BENEFIT_CATEGORY AS benefit_category,
       count(DISTINCT EMPLID) AS enrolled_count,
       CAST(sum(DEDUCTION_PER_PERIOD) AS DOUBLE) / nullif(count(DEDUCTION_PER_PERIOD), 0) AS avg_ee_deduction
FROM benefits_summary
GROUP BY BENEFIT_CATEGORY
