WITH {{clean}},
ranked AS (
  SELECT admin2_code, geonameid, name, population,
         row_number() OVER (PARTITION BY admin2_code ORDER BY population DESC, geonameid, name) AS rn,
         count(*) OVER (PARTITION BY admin2_code) AS candidates
  FROM cand WHERE admin2_code IS NOT NULL
)
SELECT admin2_code, geonameid AS shield_id, name AS shield_name, population AS shield_population, candidates
FROM ranked WHERE rn = 1
