-- Compaction into 4 files keeps every row.
SELECT count(*) AS rows, least(count(*), 4) AS files FROM quotes
