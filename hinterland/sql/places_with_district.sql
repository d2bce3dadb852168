WITH {{inhabited}}
SELECT i.geonameid, i.name, i.country_code || '.' || i.admin1_code || '.' || i.admin2_code AS district_code,
       d.name AS district_name
FROM inhabited i
LEFT JOIN admin2_districts d ON d.code = i.country_code || '.' || i.admin1_code || '.' || i.admin2_code
