WITH {{inhabited}},
pieces AS (SELECT geonameid, trim(unnest(string_split(alternatenames, ','))) AS alt_name FROM inhabited)
SELECT DISTINCT geonameid, alt_name FROM pieces WHERE alt_name <> ''
