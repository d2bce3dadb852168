WITH {{change_lines}},
{{merged}}
SELECT o.geonameid, o.population AS old_population, n.population AS new_population,
       n.population - o.population AS change
FROM latest_dump o JOIN merged n ON o.geonameid = n.geonameid
WHERE o.population IS DISTINCT FROM n.population
