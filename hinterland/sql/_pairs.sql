pair_dist AS (
  SELECT t.geonameid AS town_id, m.geonameid AS metro_id, m.name AS metro_name, m.radius_km,
    2 * 6371.0 * atan2(sqrt(a), sqrt(1 - a)) AS distance_km
  FROM (
    SELECT t.geonameid, m.geonameid AS mid,
      least(1.0, greatest(0.0,
        sin(radians(m.latitude - t.latitude) / 2) * sin(radians(m.latitude - t.latitude) / 2)
        + cos(radians(t.latitude)) * cos(radians(m.latitude))
          * sin(radians(m.longitude - t.longitude) / 2) * sin(radians(m.longitude - t.longitude) / 2))) AS a
    FROM towns t, metros m
    WHERE NOT isnan(t.latitude) AND NOT isnan(t.longitude) AND NOT isnan(m.latitude) AND NOT isnan(m.longitude)
  ) x
  JOIN towns t ON t.geonameid = x.geonameid
  JOIN metros m ON m.geonameid = x.mid
)
