parsed_exports AS (
  SELECT line_no, geonameid AS id_text, population AS pop_text, name, feature_code, feature_class, admin2_code,
    CASE WHEN regexp_full_match(trim(geonameid), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND try_cast(trim(geonameid) AS DECIMAL(38, 18)) = round(try_cast(trim(geonameid) AS DECIMAL(38, 18)))
         THEN try_cast(try_cast(trim(geonameid) AS DECIMAL(38, 18)) AS BIGINT) END AS geonameid,
    CASE WHEN regexp_full_match(trim(population), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              AND try_cast(trim(population) AS DECIMAL(38, 18)) = round(try_cast(trim(population) AS DECIMAL(38, 18)))
         THEN try_cast(try_cast(trim(population) AS DECIMAL(38, 18)) AS BIGINT) END AS population,
    CASE WHEN regexp_full_match(trim(latitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(latitude) AS DOUBLE) END AS latitude,
    CASE WHEN regexp_full_match(trim(longitude), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN try_cast(trim(longitude) AS DOUBLE) END AS longitude
  FROM place_exports
),
first_lines AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY geonameid ORDER BY line_no) AS rn
    FROM parsed_exports WHERE geonameid IS NOT NULL) WHERE rn = 1
)
