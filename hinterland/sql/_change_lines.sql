split_lines AS (
  SELECT file_name, line_no, file_date, line,
         string_split(regexp_replace(line, '\r$', ''), chr(9)) AS f
  FROM gazetteer_changes
),
parsed_lines AS (
  SELECT file_name, line_no, file_date, line, CAST(len(f) AS INTEGER) AS field_count,
    CASE WHEN regexp_full_match(nullif(f[1], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[1], '') AS BIGINT) END AS geonameid,
    nullif(f[2], '') AS name,
    nullif(f[3], '') AS asciiname,
    nullif(f[4], '') AS alternatenames,
    CASE WHEN lower(nullif(f[5], '')) = 'nan' THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(nullif(f[5], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(f[5], '') AS DOUBLE) END AS latitude,
    CASE WHEN lower(nullif(f[6], '')) = 'nan' THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(nullif(f[6], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(f[6], '') AS DOUBLE) END AS longitude,
    nullif(f[7], '') AS feature_class,
    nullif(f[8], '') AS feature_code,
    nullif(f[9], '') AS country_code,
    nullif(f[10], '') AS cc2,
    nullif(f[11], '') AS admin1_code,
    nullif(f[12], '') AS admin2_code,
    nullif(f[13], '') AS admin3_code,
    nullif(f[14], '') AS admin4_code,
    CASE WHEN regexp_full_match(nullif(f[15], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[15], '') AS BIGINT) END AS population,
    CASE WHEN regexp_full_match(nullif(f[16], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[16], '') AS INTEGER) END AS elevation,
    nullif(f[17], '') AS dem,
    nullif(f[18], '') AS timezone,
    nullif(f[19], '') AS modification_date,
    CASE
      WHEN (CASE WHEN regexp_full_match(nullif(f[1], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[1], '') AS BIGINT) END) IS NULL THEN 'bad_id'
      WHEN len(f) < 19 THEN 'too_few_fields'
      WHEN len(f) > 19 THEN 'too_many_fields'
      WHEN (nullif(f[5], '') IS NOT NULL AND CASE WHEN lower(nullif(f[5], '')) = 'nan' THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(nullif(f[5], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(f[5], '') AS DOUBLE) END IS NULL) OR (nullif(f[6], '') IS NOT NULL AND CASE WHEN lower(nullif(f[6], '')) = 'nan' THEN CAST('nan' AS DOUBLE) WHEN regexp_full_match(nullif(f[6], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(nullif(f[6], '') AS DOUBLE) END IS NULL) OR (nullif(f[15], '') IS NOT NULL AND CASE WHEN regexp_full_match(nullif(f[15], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[15], '') AS BIGINT) END IS NULL) OR (nullif(f[16], '') IS NOT NULL AND CASE WHEN regexp_full_match(nullif(f[16], ''), '[+-]?[0-9]+') THEN try_cast(nullif(f[16], '') AS INTEGER) END IS NULL) THEN 'bad_number'
    END AS reason
  FROM split_lines
)
