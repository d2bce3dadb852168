WITH {{inhabited}},
hits AS (
  SELECT c.name, i.admin2_code, i.population
  FROM charter_cities c JOIN inhabited i ON (i.name = c.name OR i.asciiname = c.name)
  WHERE c.match_kind = 'name' AND i.admin2_code IS NOT NULL
)
SELECT name, count(DISTINCT admin2_code) AS districts, max(population) AS max_population,
       min(population) AS min_population
FROM hits GROUP BY name HAVING count(DISTINCT admin2_code) >= 2
