WITH checked AS (SELECT * FROM gazetteer)
{{expectations}}
