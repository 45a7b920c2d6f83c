-- Day-over-day change of each asset's last known price per UTC day.
WITH pts AS (
  SELECT asset_name, ts, source_file, seq, CAST(timezone('UTC', ts) AS DATE) AS day, price_usd FROM quotes
  WHERE asset_name IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL
    AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan'))),
c AS (SELECT asset_name, day, last(price_usd ORDER BY ts, source_file, seq, price_usd) AS close FROM pts GROUP BY asset_name, day),
l AS (SELECT *, lag(close) OVER (PARTITION BY asset_name ORDER BY day) AS prev FROM c)
SELECT asset_name, day, close,
       CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (close / prev - 1) * 100 + 0.0 END AS change_pct
FROM l
