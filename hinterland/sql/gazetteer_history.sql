-- Each dump record until its id's first event; each day's last change line until the id's next event.
WITH {{merged_full}},
daily AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY geonameid, file_date
      ORDER BY kind DESC, line_no DESC NULLS LAST, file_name DESC NULLS LAST) AS rn
    FROM events_full)
  WHERE rn = 1
),
dated AS (SELECT *, lead(file_date) OVER (PARTITION BY geonameid ORDER BY file_date) AS next_date FROM daily),
first_event AS (SELECT geonameid, min(file_date) AS first_date FROM daily GROUP BY geonameid)
SELECT l.*, CAST(NULL AS DATE) AS valid_from, f.first_date AS valid_to
FROM latest_full l LEFT JOIN first_event f ON f.geonameid = l.geonameid
UNION ALL
SELECT geonameid, name, asciiname, alternatenames, latitude, longitude, feature_class, feature_code, country_code, cc2, admin1_code, admin2_code, admin3_code, admin4_code, population, elevation, dem, timezone, modification_date, file_date, next_date
FROM dated WHERE kind = 0
