inhabited AS (
  SELECT * FROM gazetteer
  WHERE feature_class = 'P' AND population > 0
    AND feature_code IN ('PPL', 'PPLA', 'PPLA2', 'PPLA3', 'PPLA4', 'PPLC', 'PPLL', 'PPLF')
)
