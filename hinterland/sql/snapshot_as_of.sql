-- The gazetteer at the end of 2026-11-30, the day the job reports.
WITH {{snapshot_full}}
SELECT * FROM snapshot_full
