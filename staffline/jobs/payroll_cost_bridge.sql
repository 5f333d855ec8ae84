WITH days(side, day) AS (VALUES ('old', DATE '2025-12-31'), ('new', DATE '2026-12-31')),
ranked AS (
    SELECT DISTINCT side, EMPLID, EMPL_RCD, DEPTID, EMPL_STATUS, coalesce(ANNUAL_RT, 0) AS cost,
           rank() OVER (PARTITION BY side, EMPLID, EMPL_RCD ORDER BY EFFDT DESC, EFFSEQ DESC) AS place
    FROM ps_job JOIN days ON EFFDT <= day
), live AS (SELECT * FROM ranked WHERE place = 1 AND EMPL_STATUS = 'A'),
paired AS (
    SELECT a.*, b.EMPLID IS NOT NULL AS both_live, b.DEPTID IS NOT DISTINCT FROM a.DEPTID AS same, b.cost AS other
    FROM live a LEFT JOIN live b ON b.EMPLID = a.EMPLID AND b.EMPL_RCD = a.EMPL_RCD AND b.side != a.side
)
SELECT DEPTID AS department_id,
       coalesce(sum(cost) FILTER (side = 'old'), 0) AS opening_cost,
       coalesce(sum(cost) FILTER (side = 'new' AND NOT both_live), 0) AS joined_cost,
       coalesce(sum(cost) FILTER (side = 'old' AND NOT both_live), 0) AS left_cost,
       coalesce(sum(cost) FILTER (side = 'new' AND both_live AND NOT same), 0) AS moved_in_cost,
       coalesce(sum(cost) FILTER (side = 'old' AND both_live AND NOT same), 0) AS moved_out_cost,
       coalesce(sum(cost - other) FILTER (side = 'new' AND both_live AND same), 0) AS pay_change,
       coalesce(sum(cost) FILTER (side = 'new'), 0) AS closing_cost
FROM paired GROUP BY DEPTID
