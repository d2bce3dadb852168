SELECT 'population_at_least_1' AS check_name, 'population' AS column_name,
       count(population) AS evaluated, count(*) FILTER (WHERE population < 1) AS unexpected,
       count(*) FILTER (WHERE population < 1) = 0 AS success
FROM checked
UNION ALL
SELECT 'no_sections', 'feature_code', count(feature_code), count(*) FILTER (WHERE feature_code = 'PPLX'),
       count(*) FILTER (WHERE feature_code = 'PPLX') = 0
FROM checked
UNION ALL
SELECT 'listed_name_share', 'name', count(name),
       count(*) FILTER (WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM charter_cities WHERE match_kind = 'name')),
       count(name) = 0 OR (count(name) - count(*) FILTER (WHERE name IS NOT NULL
         AND name NOT IN (SELECT name FROM charter_cities WHERE match_kind = 'name'))) >= 0.01 * count(name)
FROM checked
UNION ALL
SELECT 'class_is_p', 'feature_class', count(feature_class), count(*) FILTER (WHERE feature_class <> 'P'),
       count(*) FILTER (WHERE feature_class <> 'P') = 0
FROM checked
