WITH {{clean}},
top AS (
  SELECT CAST(row_number() OVER (ORDER BY population DESC NULLS LAST, geonameid) AS INTEGER) AS rank,
         name, admin2_code, geonameid
  FROM clean WHERE name IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
  ORDER BY population DESC NULLS LAST, geonameid LIMIT 10
)
SELECT t.rank, t.name, t.admin2_code, t.geonameid,
       (SELECT count(*) FROM clean c WHERE c.admin2_code = t.admin2_code AND c.geonameid <> t.geonameid) AS impostors
FROM top t
