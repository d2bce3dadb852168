WITH {{assignable}},
centre AS (SELECT * FROM assignable ORDER BY population DESC, geonameid LIMIT 1),
d AS (
  SELECT p.geonameid, p.name, p.population,
    least(1.0, greatest(0.0,
      sin(radians(c.latitude - p.latitude) / 2) * sin(radians(c.latitude - p.latitude) / 2)
      + cos(radians(p.latitude)) * cos(radians(c.latitude))
        * sin(radians(c.longitude - p.longitude) / 2) * sin(radians(c.longitude - p.longitude) / 2))) AS h
  FROM assignable p, centre c
)
SELECT geonameid, name, population, 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km
FROM d WHERE 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) <= 50
