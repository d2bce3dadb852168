latest_full AS (
  SELECT geonameid, name, asciiname, alternatenames, latitude, longitude, feature_class, feature_code, country_code, cc2, admin1_code, admin2_code, admin3_code, admin4_code, population, elevation, dem, timezone, modification_date FROM (
    SELECT *, row_number() OVER (
      PARTITION BY geonameid
      ORDER BY CASE WHEN regexp_full_match(modification_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN try_strptime(modification_date, '%Y-%m-%d')::DATE END DESC NULLS LAST,
               population DESC NULLS LAST, feature_code ASC NULLS FIRST,
               name ASC NULLS FIRST, asciiname ASC NULLS FIRST, alternatenames ASC NULLS FIRST, latitude ASC NULLS FIRST, longitude ASC NULLS FIRST, feature_class ASC NULLS FIRST, feature_code ASC NULLS FIRST, country_code ASC NULLS FIRST, cc2 ASC NULLS FIRST, admin1_code ASC NULLS FIRST, admin2_code ASC NULLS FIRST, admin3_code ASC NULLS FIRST, admin4_code ASC NULLS FIRST, population ASC NULLS FIRST, elevation ASC NULLS FIRST, dem ASC NULLS FIRST, timezone ASC NULLS FIRST, modification_date ASC NULLS FIRST) AS rn
    FROM gazetteer)
  WHERE rn = 1
)
