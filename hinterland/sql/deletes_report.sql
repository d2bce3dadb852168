WITH {{change_lines}},
{{merged}},
per_id AS (
  SELECT geonameid, min(file_date) AS first_delete, count(*) AS deletes
  FROM gazetteer_deletes GROUP BY geonameid
)
SELECT p.geonameid, p.first_delete, p.deletes,
       EXISTS (SELECT 1 FROM gazetteer g WHERE g.geonameid = p.geonameid) AS in_dump,
       EXISTS (SELECT 1 FROM parsed_lines c WHERE c.geonameid = p.geonameid) AS in_changes,
       EXISTS (SELECT 1 FROM merged m WHERE m.geonameid = p.geonameid) AS survives
FROM per_id p
