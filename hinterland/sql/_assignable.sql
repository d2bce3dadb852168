{{clean}},
exported AS (
  SELECT * FROM clean
  WHERE population IS NOT NULL
    AND latitude IS NOT NULL AND NOT isnan(latitude)
    AND longitude IS NOT NULL AND NOT isnan(longitude)
),
assignable AS (
  SELECT geonameid, name, population, latitude, longitude, admin2_code FROM (
    SELECT *, row_number() OVER (
      PARTITION BY geonameid
      ORDER BY population DESC, feature_code ASC NULLS FIRST, name ASC NULLS FIRST,
               latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, admin2_code ASC NULLS FIRST) AS rn
    FROM exported) WHERE rn = 1
),
{{default_split}}
