-- with: benefits_summary
-- Mean annual employee cost per benefit category.
SELECT BENEFIT_CATEGORY AS benefit_category,
       CAST(sum(ANNUAL_EE_COST) AS DOUBLE) / nullif(count(ANNUAL_EE_COST), 0) AS avg_annual_ee_cost
FROM benefits_summary
GROUP BY BENEFIT_CATEGORY
