-- Promotions per year and department against active people on 1 January.
WITH d AS (SELECT DISTINCT * FROM ps_job),
     years AS (SELECT y FROM range((SELECT min(year(EFFDT)) FROM d), (SELECT max(year(EFFDT)) FROM d) + 1) t(y)),
     at_start AS (SELECT y.y AS year, d.*,
                         rank() OVER (PARTITION BY y.y, d.EMPLID, d.EMPL_RCD ORDER BY d.EFFDT DESC, d.EFFSEQ DESC) AS rk
                  FROM years y JOIN d ON d.EFFDT <= make_date(CAST(y.y AS INTEGER), 1, 1)),
     base AS (SELECT year, DEPTID, count(DISTINCT EMPLID) AS base FROM at_start
              WHERE rk = 1 AND EMPL_STATUS = 'A' GROUP BY year, DEPTID),
     promo AS (SELECT year(EFFDT) AS year, DEPTID, count(*) AS promotions FROM d WHERE ACTION = 'PRO'
               GROUP BY year(EFFDT), DEPTID),
     j AS (SELECT coalesce(p.year, b.year) AS year,
                  CASE WHEN p.year IS NOT NULL THEN p.DEPTID ELSE b.DEPTID END AS DEPTID,
                  coalesce(p.promotions, 0) AS promotions, coalesce(b.base, 0) AS base
           FROM promo p FULL OUTER JOIN base b ON p.year = b.year AND p.DEPTID IS NOT DISTINCT FROM b.DEPTID)
SELECT CAST(year AS INTEGER) AS year, DEPTID, promotions, base,
       CASE WHEN base = 0 THEN NULL ELSE CAST(promotions AS DOUBLE) * 100.0 / base END AS promotion_rate
FROM j WHERE promotions > 0 OR base > 0
