-- Per intraday asset and UTC day: first, last, low and high price and the range in percent.
WITH pts AS (
  SELECT asset_name, ts, source_file, seq, CAST(timezone('UTC', ts) AS DATE) AS day, price_usd FROM quotes
  WHERE source_type = 'intradiario' AND asset_name IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL
    AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')))
SELECT asset_name, day, count(*) AS n,
       first(price_usd ORDER BY ts, source_file, seq, price_usd) AS open,
       last(price_usd ORDER BY ts, source_file, seq, price_usd) AS close,
       min(price_usd) AS low, max(price_usd) AS high,
       CASE WHEN min(price_usd) = 0 THEN NULL ELSE (max(price_usd) - min(price_usd)) / min(price_usd) * 100 + 0.0 END AS range_pct
FROM pts GROUP BY asset_name, day
