WITH {{inhabited}}
SELECT * FROM inhabited
