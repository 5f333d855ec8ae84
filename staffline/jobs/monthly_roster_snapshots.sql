-- with: roster_month_ends
-- Rows and active rows of each month-end snapshot of 2026, empty months included.
WITH months AS (SELECT CAST(m AS DATE) AS SNAPSHOT_MONTH FROM range(DATE '2026-01-01', DATE '2026-12-02', INTERVAL 1 MONTH) t(m)),
     c AS (SELECT CAST(date_trunc('month', SNAPSHOT_DATE) AS DATE) AS SNAPSHOT_MONTH, count(*) AS row_count,
                  count(*) FILTER (WHERE EMPL_STATUS = 'A') AS active_rows
           FROM roster_month_ends GROUP BY SNAPSHOT_DATE)
SELECT m.SNAPSHOT_MONTH, coalesce(c.row_count, 0) AS row_count, coalesce(c.active_rows, 0) AS active_rows
FROM months m LEFT JOIN c ON c.SNAPSHOT_MONTH = m.SNAPSHOT_MONTH
