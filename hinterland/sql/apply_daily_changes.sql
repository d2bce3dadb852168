WITH {{merged_full}}
SELECT * FROM merged_full
