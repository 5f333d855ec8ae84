WITH ends AS (
  SELECT CAST(m AS DATE) AS month, last_day(CAST(m AS DATE)) AS e
  FROM generate_series(DATE '2026-01-01', DATE '2026-12-01', INTERVAL 1 MONTH) AS t(m)
), ranked AS (
  SELECT month, side, EMPLID, DEPTID, EMPL_STATUS,
         rank() OVER (PARTITION BY month, side, EMPLID, EMPL_RCD ORDER BY EFFDT DESC, EFFSEQ DESC) AS place
  FROM ends, (VALUES ('reported'), ('restated')) AS s(side), ps_job
  WHERE EFFDT <= e AND (side = 'restated' OR CAST(LASTUPDDTTM AS DATE) <= e)
), people AS (
  SELECT month, DEPTID AS department_id, EMPLID, bool_or(side = 'reported') AS before, bool_or(side = 'restated') AS now
  FROM ranked WHERE place = 1 AND EMPL_STATUS = 'A' GROUP BY ALL
)
SELECT month, department_id, count_if(before) AS reported_headcount, count_if(now) AS restated_headcount,
       count_if(now AND NOT before) AS late_additions, count_if(before AND NOT now) AS late_removals
FROM people GROUP BY ALL
