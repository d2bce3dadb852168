WITH {{change_lines}},
dated AS (
  SELECT *, CASE WHEN regexp_full_match(modification_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN try_strptime(modification_date, '%Y-%m-%d')::DATE END AS mod_date
  FROM parsed_lines WHERE geonameid IS NOT NULL
)
SELECT file_name, line_no, geonameid, file_date, mod_date AS modification_date,
       CAST(date_diff('day', mod_date, file_date) - 1 AS INTEGER) AS days_late
FROM dated WHERE mod_date < file_date - INTERVAL 1 DAY
