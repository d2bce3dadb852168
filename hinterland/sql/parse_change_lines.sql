WITH {{change_lines}}
SELECT file_name, line_no, file_date, field_count, geonameid, name, asciiname, alternatenames, latitude, longitude,
       feature_class, feature_code, country_code, cc2, admin1_code, admin2_code, admin3_code, admin4_code,
       population, elevation, dem, timezone, modification_date
FROM parsed_lines WHERE geonameid IS NOT NULL
