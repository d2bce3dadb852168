metros AS (
  SELECT geonameid, name, population, latitude, longitude,
         10.0 + 80.0 * (1.0 - exp(-population / 1443000.0)) AS radius_km
  FROM assignable WHERE population >= 200000
),
towns AS (SELECT * FROM assignable WHERE population < 200000)
