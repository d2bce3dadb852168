WITH {{assignable}}, {{pairs}},
scored AS (
  SELECT town_id, metro_id, exp(-1.4 * distance_km / radius_km) AS impact
  FROM pair_dist WHERE distance_km <= radius_km
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY town_id ORDER BY impact DESC, metro_id) AS rn,
         count(*) OVER (PARTITION BY town_id) AS n
  FROM scored
)
SELECT a.town_id AS geonameid, a.n AS metros_in_reach, a.metro_id AS best_metro_id, a.impact AS best_impact,
       b.metro_id AS second_metro_id, b.impact AS second_impact
FROM ranked a JOIN ranked b ON a.town_id = b.town_id AND a.rn = 1 AND b.rn = 2
