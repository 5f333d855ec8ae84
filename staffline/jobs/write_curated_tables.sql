-- with: employee_roster, benefits_summary, leave_balances, training_compliance
-- Row counts of the four curated datasets.
SELECT 'employee_roster' AS table_name, count(*) AS row_count FROM employee_roster
UNION ALL SELECT 'benefits_summary', count(*) FROM benefits_summary
UNION ALL SELECT 'leave_balances', count(*) FROM leave_balances
UNION ALL SELECT 'training_compliance', count(*) FROM training_compliance
