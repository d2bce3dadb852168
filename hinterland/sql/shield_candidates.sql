WITH inhabited AS (
  SELECT * FROM gazetteer
  WHERE feature_class = 'P' AND population > 0
    AND feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLA4', 'PPLC', 'PPLL', 'PPLF')
),
names AS (SELECT name FROM charter_cities WHERE match_kind = 'name'),
aliases AS (SELECT name FROM charter_cities WHERE match_kind = 'alias'),
tagged AS (
  SELECT i.*,
    CASE
      WHEN i.name IN (SELECT name FROM names) THEN 'name'
      WHEN i.asciiname IN (SELECT name FROM names) THEN 'asciiname'
      WHEN EXISTS (SELECT 1 FROM aliases a WHERE contains(i.alternatenames, a.name)) THEN 'alias'
    END AS matched_by
  FROM inhabited i
)
SELECT geonameid, name, asciiname, admin2_code, population, matched_by
FROM tagged WHERE matched_by IS NOT NULL
