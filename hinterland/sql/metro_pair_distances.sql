WITH {{assignable}},
mp AS (
  SELECT a.geonameid AS metro_a, b.geonameid AS metro_b,
    least(1.0, greatest(0.0,
      sin(radians(b.latitude - a.latitude) / 2) * sin(radians(b.latitude - a.latitude) / 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude))
        * sin(radians(b.longitude - a.longitude) / 2) * sin(radians(b.longitude - a.longitude) / 2))) AS h
  FROM metros a, metros b WHERE a.geonameid < b.geonameid
)
SELECT metro_a, metro_b, 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km
FROM mp WHERE 2 * 6371.0 * atan2(sqrt(h), sqrt(1 - h)) <= 180
