WITH {{clean}}
SELECT i.geonameid, i.name, i.population, i.feature_code, i.admin2_code, s.shield_id
FROM inhabited i JOIN shields s ON i.admin2_code = s.admin2_code
WHERE i.geonameid <> s.shield_id
