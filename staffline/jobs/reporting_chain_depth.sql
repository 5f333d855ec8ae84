-- Depth below the top of each reporting chain, walking down from people without a manager.
WITH RECURSIVE people AS (
  SELECT EMPLID, min(SUPERVISOR_ID) AS SUPERVISOR_ID FROM (
    SELECT *, rank() OVER (PARTITION BY EMPLID, EMPL_RCD ORDER BY EFFDT DESC, EFFSEQ DESC) AS rk
    FROM (SELECT DISTINCT * FROM ps_job WHERE EFFDT <= DATE '2026-12-31'))
  WHERE rk = 1 AND EMPL_RCD = 0 AND EMPL_STATUS = 'A'
  GROUP BY EMPLID),
links AS (
  SELECT p.EMPLID, CASE WHEN m.EMPLID IS NOT NULL AND p.SUPERVISOR_ID <> p.EMPLID THEN p.SUPERVISOR_ID END AS MANAGER
  FROM people p LEFT JOIN people m ON p.SUPERVISOR_ID = m.EMPLID),
walk(EMPLID, depth, top_emplid) AS (
  SELECT EMPLID, 0, EMPLID FROM links WHERE MANAGER IS NULL
  UNION ALL
  SELECT l.EMPLID, w.depth + 1, w.top_emplid FROM links l JOIN walk w ON l.MANAGER = w.EMPLID)
SELECT p.EMPLID, CAST(w.depth AS INTEGER) AS depth, w.top_emplid
FROM people p LEFT JOIN walk w ON p.EMPLID = w.EMPLID
