{{change_lines}},
{{latest_full}},
events_full AS (
  SELECT geonameid, file_date, 0 AS kind, line_no, file_name, name, asciiname, alternatenames, latitude, longitude, feature_class, feature_code, country_code, cc2, admin1_code, admin2_code, admin3_code, admin4_code, population, elevation, dem, timezone, modification_date
  FROM parsed_lines WHERE reason IS NULL
  UNION ALL
  SELECT geonameid, file_date, 1 AS kind, NULL, NULL, NULL AS name, NULL AS asciiname, NULL AS alternatenames, NULL AS latitude, NULL AS longitude, NULL AS feature_class, NULL AS feature_code, NULL AS country_code, NULL AS cc2, NULL AS admin1_code, NULL AS admin2_code, NULL AS admin3_code, NULL AS admin4_code, NULL AS population, NULL AS elevation, NULL AS dem, NULL AS timezone, NULL AS modification_date FROM gazetteer_deletes
),
last_full AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY geonameid
      ORDER BY file_date DESC, kind DESC, line_no DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
    FROM events_full)
  WHERE rn = 1
),
merged_full AS (
  SELECT geonameid, name, asciiname, alternatenames, latitude, longitude, feature_class, feature_code, country_code, cc2, admin1_code, admin2_code, admin3_code, admin4_code, population, elevation, dem, timezone, modification_date FROM latest_full WHERE geonameid NOT IN (SELECT geonameid FROM events_full)
  UNION ALL
  SELECT geonameid, name, asciiname, alternatenames, latitude, longitude, feature_class, feature_code, country_code, cc2, admin1_code, admin2_code, admin3_code, admin4_code, population, elevation, dem, timezone, modification_date FROM last_full WHERE kind = 0
)
