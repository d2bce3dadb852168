WITH {{change_lines}},
per_day AS (
  SELECT file_date, count(*) AS lines, count(reason) AS quarantined FROM parsed_lines GROUP BY file_date
),
new_ids AS (
  SELECT file_date, count(DISTINCT geonameid) AS new_ids FROM parsed_lines p
  WHERE reason IS NULL AND NOT EXISTS (SELECT 1 FROM gazetteer g WHERE g.geonameid = p.geonameid)
  GROUP BY file_date
),
dels AS (SELECT file_date, count(*) AS deletes FROM gazetteer_deletes GROUP BY file_date),
days AS (SELECT file_date FROM per_day UNION SELECT file_date FROM dels)
SELECT d.file_date, coalesce(p.lines, 0) AS lines, coalesce(p.quarantined, 0) AS quarantined,
       coalesce(p.lines, 0) - coalesce(p.quarantined, 0) AS applied, coalesce(n.new_ids, 0) AS new_ids,
       coalesce(x.deletes, 0) AS deletes
FROM days d LEFT JOIN per_day p USING (file_date) LEFT JOIN new_ids n USING (file_date) LEFT JOIN dels x USING (file_date)
