WITH {{clean}}, checked AS (SELECT * FROM clean),
expectations AS (
{{expectations}}
),
top AS (
  SELECT name, admin2_code, geonameid
  FROM clean WHERE name IN (SELECT name FROM charter_cities WHERE match_kind = 'name')
  ORDER BY population DESC NULLS LAST, geonameid LIMIT 10
),
impostors AS (
  SELECT CAST(coalesce(sum((SELECT count(*) FROM clean c
                            WHERE c.admin2_code = t.admin2_code AND c.geonameid <> t.geonameid)), 0) AS BIGINT) AS n
  FROM top t
)
SELECT 'impostors' AS check_name, n AS failures, n = 0 AS success FROM impostors
UNION ALL
SELECT check_name, unexpected, success FROM expectations
