-- Earliest and latest price per asset by position.
WITH pts AS (SELECT asset_name, ts, source_file, seq, CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS price_usd FROM quotes WHERE asset_name IS NOT NULL AND ts IS NOT NULL)
SELECT asset_name,
       first(price_usd ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST) AS first_price,
       last(price_usd ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST) AS last_price
FROM pts
GROUP BY asset_name
