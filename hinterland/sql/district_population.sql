WITH {{assignable}}
SELECT admin2_code, count(*) AS places, CAST(sum(population) AS BIGINT) AS population,
       arg_min(geonameid, (-population, geonameid)) AS largest_id, max(population) AS largest_population
FROM assignable WHERE admin2_code IS NOT NULL GROUP BY admin2_code
