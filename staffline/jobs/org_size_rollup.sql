-- People below each manager, from the transitive closure of reporting links reached from the top.
WITH RECURSIVE people AS (
  SELECT EMPLID, min(SUPERVISOR_ID) AS SUPERVISOR_ID FROM (
    SELECT *, rank() OVER (PARTITION BY EMPLID, EMPL_RCD ORDER BY EFFDT DESC, EFFSEQ DESC) AS rk
    FROM (SELECT DISTINCT * FROM ps_job WHERE EFFDT <= DATE '2026-12-31'))
  WHERE rk = 1 AND EMPL_RCD = 0 AND EMPL_STATUS = 'A'
  GROUP BY EMPLID),
links AS (
  SELECT p.EMPLID, CASE WHEN m.EMPLID IS NOT NULL AND p.SUPERVISOR_ID <> p.EMPLID THEN p.SUPERVISOR_ID END AS MANAGER
  FROM people p LEFT JOIN people m ON p.SUPERVISOR_ID = m.EMPLID),
walk(EMPLID) AS (
  SELECT EMPLID FROM links WHERE MANAGER IS NULL
  UNION ALL
  SELECT l.EMPLID FROM links l JOIN walk w ON l.MANAGER = w.EMPLID),
below(ancestor, EMPLID) AS (
  SELECT l.MANAGER, l.EMPLID FROM links l JOIN walk w ON l.EMPLID = w.EMPLID WHERE l.MANAGER IS NOT NULL
  UNION ALL
  SELECT l.MANAGER, b.EMPLID FROM below b JOIN links l ON b.ancestor = l.EMPLID WHERE l.MANAGER IS NOT NULL)
SELECT ancestor AS EMPLID, count(DISTINCT EMPLID) AS org_size
FROM below
GROUP BY ancestor
