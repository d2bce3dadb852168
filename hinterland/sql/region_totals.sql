-- Each level by a grouping of its own.
WITH {{country_places}},
one AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY geonameid ORDER BY population DESC, country_code NULLS FIRST, admin1_code NULLS FIRST,
        admin2_code NULLS FIRST) AS rn
    FROM country_places)
  WHERE rn = 1
),
levels AS (
  SELECT 'all' AS level, NULL AS c, NULL AS a1, NULL AS a2, geonameid, population FROM one
  UNION ALL SELECT 'country', country_code, NULL, NULL, geonameid, population FROM one
  UNION ALL SELECT 'province', country_code, admin1_code, NULL, geonameid, population FROM one
  UNION ALL SELECT 'district', country_code, admin1_code, admin2_code, geonameid, population FROM one
)
SELECT level, c AS country_code, a1 AS admin1_code, a2 AS admin2_code, count(*) AS places,
  CAST(sum(population) AS BIGINT) AS population, count(*) FILTER (WHERE population >= 200000) AS metros,
  arg_min(geonameid, (-population, geonameid)) AS largest_id
FROM levels GROUP BY level, c, a1, a2
