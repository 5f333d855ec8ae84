-- with: employee_roster, benefits_summary, leave_balances, training_compliance
-- Row counts of the four published views, in name order.
SELECT 'vw_benefits_summary' AS view_name, count(*) AS row_count FROM benefits_summary
UNION ALL SELECT 'vw_employee_roster', count(*) FROM employee_roster
UNION ALL SELECT 'vw_leave_balances', count(*) FROM leave_balances
UNION ALL SELECT 'vw_training_compliance', count(*) FROM training_compliance
ORDER BY view_name
