WITH {{clean}}, checked AS (SELECT * FROM clean)
{{expectations}}
