WITH {{exports}},
firsts AS (SELECT geonameid, min(line_no) AS first_line FROM parsed_exports WHERE geonameid IS NOT NULL GROUP BY geonameid),
tagged AS (
  SELECT p.line_no, p.id_text AS geonameid, p.pop_text AS population,
    CASE WHEN p.geonameid IS NULL THEN 'bad_id'
         WHEN p.line_no > f.first_line THEN 'repeated_id'
         WHEN p.population IS NULL THEN 'missing_population' END AS reason
  FROM parsed_exports p LEFT JOIN firsts f ON f.geonameid = p.geonameid
)
SELECT * FROM tagged WHERE reason IS NOT NULL
