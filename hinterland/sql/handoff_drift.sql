WITH {{assignable}}, {{exports}},
in_file AS (
  SELECT geonameid, nullif(name, '') AS name, population, latitude, longitude, nullif(admin2_code, '') AS admin2_code
  FROM first_lines WHERE population IS NOT NULL
),
fresh AS (
  SELECT geonameid, nullif(name, '') AS name, population, latitude, longitude, nullif(admin2_code, '') AS admin2_code
  FROM assignable
),
compared AS (
  SELECT coalesce(f.geonameid, n.geonameid) AS geonameid,
    CASE WHEN f.geonameid IS NULL THEN 'missing' WHEN n.geonameid IS NULL THEN 'left_over' ELSE 'changed' END AS status,
    concat_ws(',',
      CASE WHEN f.name IS DISTINCT FROM n.name THEN 'name' END,
      CASE WHEN f.population IS DISTINCT FROM n.population THEN 'population' END,
      CASE WHEN f.latitude IS DISTINCT FROM n.latitude THEN 'latitude' END,
      CASE WHEN f.longitude IS DISTINCT FROM n.longitude THEN 'longitude' END,
      CASE WHEN f.admin2_code IS DISTINCT FROM n.admin2_code THEN 'admin2_code' END) AS differs,
    f.population AS file_population, n.population AS fresh_population
  FROM in_file f FULL JOIN fresh n ON f.geonameid = n.geonameid
)
SELECT geonameid, status, CASE WHEN status = 'changed' THEN differs END AS differs, file_population, fresh_population
FROM compared WHERE status <> 'changed' OR differs <> ''
