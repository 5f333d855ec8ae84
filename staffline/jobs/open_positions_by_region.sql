WITH place AS (
  SELECT LOCATION, STATE, EFF_STATUS FROM ps_location_tbl WHERE EFFDT <= DATE '2026-12-31'
  QUALIFY row_number() OVER (PARTITION BY LOCATION ORDER BY EFFDT DESC, SETID) = 1
), post AS (
  SELECT DISTINCT POSITION_NBR, EFF_STATUS, FILL_STATUS, DEPTID, LOCATION FROM ps_position_data WHERE EFFDT <= DATE '2026-12-31'
  QUALIFY rank() OVER (PARTITION BY POSITION_NBR ORDER BY EFFDT DESC) = 1
)
SELECT CASE WHEN place.EFF_STATUS <> 'I' THEN STATE END AS region, DEPTID AS department_id, count(*) AS positions,
       count(*) FILTER (WHERE FILL_STATUS = 'O') AS open_positions, count(*) FILTER (WHERE FILL_STATUS = 'F') AS filled_positions,
       100.0 * count(*) FILTER (WHERE FILL_STATUS = 'O') / nullif(count(*) FILTER (WHERE FILL_STATUS IN ('O', 'F')), 0) AS open_rate
FROM post LEFT JOIN place USING (LOCATION) WHERE post.EFF_STATUS = 'A'
GROUP BY ALL
