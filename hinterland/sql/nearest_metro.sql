WITH {{assignable}}, {{pairs}},
best AS (
  SELECT town_id, arg_min(metro_id, (distance_km, metro_id)) AS metro_id, min(distance_km) AS distance_km
  FROM pair_dist WHERE NOT isnan(distance_km) GROUP BY town_id
)
SELECT t.geonameid, b.metro_id, b.distance_km FROM towns t LEFT JOIN best b ON b.town_id = t.geonameid
