SELECT geonameid, latitude, longitude, problem FROM (
  SELECT geonameid, latitude, longitude,
    CASE
      WHEN latitude IS NULL OR longitude IS NULL THEN 'null'
      WHEN isnan(latitude) OR isnan(longitude) THEN 'nan'
      WHEN abs(latitude) > 90 OR abs(longitude) > 180 THEN 'out_of_range'
      WHEN latitude = 0 AND longitude = 0 THEN 'null_island'
    END AS problem
  FROM gazetteer) WHERE problem IS NOT NULL
