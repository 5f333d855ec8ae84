-- with: employee_roster
-- Monthly turnover 2026-01 to 2026-12 over distinct (EMPLID, HIRE_DT, TERMINATION_DT) spells.
WITH spells AS (SELECT DISTINCT EMPLID, HIRE_DT, TERMINATION_DT FROM employee_roster WHERE HIRE_DT IS NOT NULL),
     months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2026-01-01', DATE '2026-12-02', INTERVAL 1 MONTH) t(m)),
     c AS (SELECT m.month,
                  count(s.EMPLID) FILTER (WHERE s.HIRE_DT < m.month AND (s.TERMINATION_DT IS NULL OR s.TERMINATION_DT >= m.month)) AS opening_headcount,
                  count(s.EMPLID) FILTER (WHERE date_trunc('month', s.HIRE_DT) = m.month) AS hires,
                  count(s.EMPLID) FILTER (WHERE date_trunc('month', s.TERMINATION_DT) = m.month) AS terminations
           FROM months m LEFT JOIN spells s ON TRUE
           GROUP BY m.month)
SELECT month, opening_headcount, hires, terminations,
       opening_headcount + hires - terminations AS closing_headcount,
       CASE WHEN (opening_headcount + (opening_headcount + hires - terminations)) = 0 THEN NULL
            ELSE CAST(terminations AS DOUBLE) * 100.0 / ((opening_headcount + (opening_headcount + hires - terminations)) / 2.0) END AS turnover_rate
FROM c
