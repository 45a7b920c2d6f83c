-- The gold run returns the appreciation ranking, best first.
WITH pts AS (SELECT asset_name, ts, source_file, seq, CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS price_usd FROM quotes WHERE asset_name IS NOT NULL AND ts IS NOT NULL),
fl AS (SELECT asset_name,
       first(price_usd ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST) AS first_price,
       last(price_usd ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST) AS last_price
FROM pts
GROUP BY asset_name)
SELECT *, CAST(row_number() OVER (ORDER BY return_pct DESC NULLS LAST, asset_name) AS INTEGER) AS position
FROM (SELECT asset_name, first_price, last_price, CASE WHEN first_price IS NULL OR last_price IS NULL OR first_price = 0 THEN NULL
            ELSE (last_price - first_price) / first_price * 100 + 0.0 END AS return_pct FROM fl)
