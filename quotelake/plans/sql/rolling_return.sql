-- Appreciation over the trailing 7 days of daily closes, per asset and UTC day.
WITH pts AS (
  SELECT asset_name, ts, source_file, seq, CAST(timezone('UTC', ts) AS DATE) AS day, price_usd FROM quotes
  WHERE asset_name IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL
    AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan'))),
c AS (SELECT asset_name, day, last(price_usd ORDER BY ts, source_file, seq, price_usd) AS close FROM pts GROUP BY asset_name, day),
b AS (SELECT *, last_value(close) OVER (PARTITION BY asset_name ORDER BY day
                RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 7 DAY PRECEDING) AS base_close FROM c)
SELECT asset_name, day, close, base_close,
       CASE WHEN base_close IS NULL OR base_close = 0 THEN NULL ELSE (close - base_close) / base_close * 100 + 0.0 END AS return_pct
FROM b
