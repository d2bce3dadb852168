{{exports}},
assignable AS (
  SELECT geonameid, name, population, latitude, longitude, admin2_code FROM first_lines WHERE population IS NOT NULL
),
{{default_split}}
