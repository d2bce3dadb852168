latest_dump AS (
  SELECT geonameid, population FROM (
    SELECT geonameid, population,
           row_number() OVER (
             PARTITION BY geonameid
             ORDER BY CASE WHEN regexp_full_match(modification_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                           THEN try_strptime(modification_date, '%Y-%m-%d')::DATE END DESC NULLS LAST,
                      population DESC NULLS LAST, feature_code ASC NULLS FIRST) AS rn
    FROM gazetteer)
  WHERE rn = 1
),
change_events AS (
  SELECT geonameid, file_date, 0 AS kind, line_no, file_name, population
  FROM parsed_lines WHERE reason IS NULL
  UNION ALL
  SELECT geonameid, file_date, 1 AS kind, NULL, NULL, NULL FROM gazetteer_deletes
),
last_event AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY geonameid
      ORDER BY file_date DESC, kind DESC, line_no DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
    FROM change_events)
  WHERE rn = 1
),
merged AS (
  SELECT geonameid, population FROM latest_dump
  WHERE geonameid NOT IN (SELECT geonameid FROM change_events)
  UNION ALL
  SELECT geonameid, population FROM last_event WHERE kind = 0
)
