-- Pairs of employee ids with equal normalised primary names and birth date.
WITH c AS (
  SELECT DISTINCT n.EMPLID,
         lower(trim(regexp_replace(n.FIRST_NAME, '\s+', ' ', 'g'))) AS f,
         lower(trim(regexp_replace(n.LAST_NAME, '\s+', ' ', 'g'))) AS l,
         p.BIRTHDATE
  FROM ps_names n JOIN ps_person p ON n.EMPLID = p.EMPLID
  WHERE n.NAME_TYPE = 'PRI' AND p.BIRTHDATE IS NOT NULL AND n.FIRST_NAME IS NOT NULL AND n.LAST_NAME IS NOT NULL),
pairs AS (
  SELECT a.EMPLID AS EMPLID_A, b.EMPLID AS EMPLID_B, a.f, a.l, a.BIRTHDATE,
         row_number() OVER (PARTITION BY a.EMPLID, b.EMPLID ORDER BY a.l, a.f) AS rn
  FROM c a JOIN c b ON a.f = b.f AND a.l = b.l AND a.BIRTHDATE = b.BIRTHDATE AND a.EMPLID < b.EMPLID)
SELECT EMPLID_A, EMPLID_B, f AS FIRST_NAME_NORM, l AS LAST_NAME_NORM, BIRTHDATE FROM pairs WHERE rn = 1
