WITH {{clean}}
SELECT CAST(row_number() OVER (ORDER BY population DESC NULLS LAST, geonameid) AS INTEGER) AS rank,
       name, admin2_code, geonameid, population
FROM clean WHERE name IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
ORDER BY population DESC NULLS LAST, geonameid LIMIT 10
