-- Intraday asset-days with 24 rows, one per UTC hour.
SELECT asset_name, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT hour(timezone('UTC', ts))) AS n_hours,
       count(*) = 24 AND count(DISTINCT hour(timezone('UTC', ts))) = 24 AS complete
FROM quotes WHERE source_type = 'intradiario' AND asset_name IS NOT NULL AND ts IS NOT NULL
GROUP BY asset_name, day
