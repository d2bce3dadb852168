WITH g AS (
  SELECT *, coalesce(feature_class = 'P' AND population > 0
    AND feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLA4', 'PPLC', 'PPLL', 'PPLF'), false) AS ok
  FROM gazetteer
)
SELECT country_code, count(*) AS row_count, count(*) FILTER (WHERE ok) AS inhabited,
       CAST(coalesce(sum(population) FILTER (WHERE ok), 0) AS BIGINT) AS population,
       max(population) FILTER (WHERE ok) AS max_population
FROM g GROUP BY country_code
