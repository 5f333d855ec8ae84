WITH events AS (
    SELECT DISTINCT POSITION_NBR, EFFDT, DEPTID,
           CASE WHEN EFF_STATUS IS DISTINCT FROM 'A' THEN 'abolished' WHEN FILL_STATUS = 'O' THEN 'open' WHEN FILL_STATUS = 'F' THEN 'filled' END AS state
    FROM ps_position_data WHERE EFFDT <= DATE '2026-12-31'
), spans AS (
    SELECT o.EFFDT AS opened, o.DEPTID,
           (SELECT min(e.EFFDT) FROM events e WHERE e.POSITION_NBR = o.POSITION_NBR AND e.EFFDT > o.EFFDT AND e.state IN ('filled', 'abolished')) AS closed,
           o.POSITION_NBR,
           (SELECT arg_max(e.state, e.EFFDT) FROM events e WHERE e.POSITION_NBR = o.POSITION_NBR AND e.EFFDT < o.EFFDT AND e.state IS NOT NULL) AS before
    FROM events o WHERE o.state = 'open'
), ended AS (
    SELECT s.*, e.state AS outcome, date_diff('day', opened, coalesce(closed, DATE '2026-12-31')) AS days
    FROM spans s LEFT JOIN events e ON e.POSITION_NBR = s.POSITION_NBR AND e.EFFDT = s.closed
    WHERE before IS DISTINCT FROM 'open'
)
SELECT year(opened) AS year, DEPTID AS department_id, count(*) AS vacancies, count(*) FILTER (outcome = 'filled') AS filled,
       count(*) FILTER (outcome = 'abolished') AS abolished, count(*) FILTER (outcome IS NULL) AS still_open,
       avg(days) FILTER (outcome = 'filled') AS mean_days_to_fill, median(days) FILTER (outcome = 'filled') AS median_days_to_fill,
       max(days) FILTER (outcome IS NULL) AS longest_open_days
FROM ended GROUP BY ALL
