-- One averaged price per asset and instant.
WITH pts AS (SELECT asset_name, ts, source_file, seq, CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS price_usd FROM quotes WHERE asset_name IS NOT NULL AND ts IS NOT NULL)
SELECT asset_name, ts, avg(price_usd) AS price_usd FROM pts GROUP BY asset_name, ts
