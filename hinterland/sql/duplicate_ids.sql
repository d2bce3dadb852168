WITH per_row AS (
  SELECT geonameid, count(*) AS n FROM gazetteer
  GROUP BY geonameid, name, asciiname, alternatenames, latitude, longitude, feature_class, feature_code, country_code, cc2, admin1_code, admin2_code, admin3_code, admin4_code, population, elevation, dem, timezone, modification_date
)
SELECT geonameid, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM per_row GROUP BY geonameid HAVING sum(n) > 1
