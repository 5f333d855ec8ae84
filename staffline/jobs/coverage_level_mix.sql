-- with: benefits_summary
-- Enrolled people per coverage level.
SELECT COVERAGE_LEVEL AS coverage_level, count(DISTINCT EMPLID) AS enrolled_count
FROM benefits_summary
GROUP BY COVERAGE_LEVEL
