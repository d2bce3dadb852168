-- After every daily file the stored table equals cleaning the merged gazetteer:
-- a CTE named gazetteer (the merged table) stands in for the dump.
WITH {{merged_full}},
gazetteer AS (SELECT * FROM merged_full),
{{clean}}
SELECT * FROM clean
