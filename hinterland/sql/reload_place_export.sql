WITH {{exports}}
SELECT geonameid, name, population, latitude, longitude, feature_code, feature_class, admin2_code
FROM first_lines WHERE population IS NOT NULL
