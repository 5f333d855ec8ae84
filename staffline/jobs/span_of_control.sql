-- Direct reports per manager among people active on their primary job at 2026-12-31.
WITH people AS (
  SELECT EMPLID, min(SUPERVISOR_ID) AS SUPERVISOR_ID FROM (
    SELECT *, rank() OVER (PARTITION BY EMPLID, EMPL_RCD ORDER BY EFFDT DESC, EFFSEQ DESC) AS rk
    FROM (SELECT DISTINCT * FROM ps_job WHERE EFFDT <= DATE '2026-12-31'))
  WHERE rk = 1 AND EMPL_RCD = 0 AND EMPL_STATUS = 'A'
  GROUP BY EMPLID),
links AS (
  SELECT p.EMPLID, CASE WHEN m.EMPLID IS NOT NULL AND p.SUPERVISOR_ID <> p.EMPLID THEN p.SUPERVISOR_ID END AS MANAGER
  FROM people p LEFT JOIN people m ON p.SUPERVISOR_ID = m.EMPLID)
SELECT MANAGER AS EMPLID, count(*) AS direct_reports
FROM links WHERE MANAGER IS NOT NULL
GROUP BY MANAGER
