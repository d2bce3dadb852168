WITH {{assignable}}, {{pairs}},
scored AS (
  SELECT town_id, metro_id, metro_name, distance_km, exp(-1.4 * distance_km / radius_km) AS impact
  FROM pair_dist WHERE distance_km <= radius_km
)
SELECT geonameid, w.metro_id, w.metro_name, w.distance_km, w.impact FROM (
  SELECT town_id AS geonameid,
         arg_min({'metro_id': metro_id, 'metro_name': metro_name, 'distance_km': distance_km, 'impact': impact},
                 (-impact, metro_id)) AS w
  FROM scored GROUP BY town_id)
