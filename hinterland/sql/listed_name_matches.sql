WITH {{clean}},
hits AS (
  SELECT c.name, c.match_kind, i.geonameid, i.admin2_code
  FROM charter_cities c JOIN inhabited i
    ON (c.match_kind = 'name' AND (i.name = c.name OR i.asciiname = c.name))
    OR (c.match_kind = 'alias' AND contains(i.alternatenames, c.name))
),
per AS (
  SELECT name, match_kind, count(*) AS row_count, count(DISTINCT admin2_code) AS districts
  FROM hits GROUP BY name, match_kind
),
sh AS (
  SELECT h.name, h.match_kind, count(DISTINCT s.admin2_code) AS shields
  FROM (SELECT DISTINCT name, match_kind, geonameid FROM hits) h JOIN shields s ON s.shield_id = h.geonameid
  GROUP BY h.name, h.match_kind
)
SELECT c.name, c.match_kind, coalesce(p.row_count, 0) AS row_count, coalesce(p.districts, 0) AS districts,
       coalesce(sh.shields, 0) AS shields
FROM charter_cities c
LEFT JOIN per p ON p.name = c.name AND p.match_kind = c.match_kind
LEFT JOIN sh ON sh.name = c.name AND sh.match_kind = c.match_kind
