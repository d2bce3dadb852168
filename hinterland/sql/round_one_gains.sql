WITH {{assignable}}, {{pairs}},
scored AS (
  SELECT town_id, metro_id, exp(-1.4 * distance_km / radius_km) AS impact
  FROM pair_dist WHERE distance_km <= radius_km
),
best AS (SELECT town_id, arg_min(metro_id, (-impact, metro_id)) AS metro_id FROM scored GROUP BY town_id)
SELECT b.metro_id, CAST(sum(t.population) AS BIGINT) AS gained_pop, count(*) AS gained_towns
FROM best b JOIN towns t ON t.geonameid = b.town_id GROUP BY b.metro_id
