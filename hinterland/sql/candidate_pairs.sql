WITH {{assignable}}, {{pairs}}
SELECT town_id, metro_id, distance_km FROM pair_dist WHERE distance_km <= 90
