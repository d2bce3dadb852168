WITH {{clean}},
named AS (
  SELECT geonameid, w.name, w.admin2_code FROM (
  SELECT geonameid, arg_min({'name': name, 'admin2_code': admin2_code}, (-population, name)) AS w
  FROM clean
  WHERE name IN (SELECT name FROM charter_cities WHERE match_kind = 'name') AND admin2_code IS NOT NULL
  GROUP BY geonameid)
)
SELECT n.geonameid, n.name, n.admin2_code,
       (SELECT count(*) FROM clean c WHERE c.admin2_code = n.admin2_code AND c.geonameid <> n.geonameid) AS impostors
FROM named n
