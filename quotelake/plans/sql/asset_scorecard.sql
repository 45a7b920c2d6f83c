-- Size, mean price, volatility, appreciation, liquidity and correlation per asset.
WITH pts AS (SELECT asset_name, ts, source_file, seq, CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS price_usd FROM quotes WHERE asset_name IS NOT NULL AND ts IS NOT NULL),
fl AS (SELECT asset_name,
       first(price_usd ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST) AS first_price,
       last(price_usd ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST) AS last_price
FROM pts
GROUP BY asset_name),
base AS (SELECT asset_name, count(*) AS n, avg(p) AS mean_price, stddev_samp(p) AS stddev_price
         FROM (SELECT asset_name, CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS p FROM quotes WHERE asset_name IS NOT NULL) GROUP BY asset_name),
c AS (SELECT asset_name, covar_samp(volume, price_usd) FILTER (WHERE price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')))
       / nullif(stddev_samp(volume) FILTER (WHERE price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))) * stddev_samp(price_usd) FILTER (WHERE price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))), 0) AS corr FROM quotes WHERE asset_name IS NOT NULL GROUP BY asset_name),
m AS (SELECT asset_name, count(*) AS days, avg(daily) AS mean_daily_volume FROM (
  SELECT asset_name, CAST(timezone('UTC', ts) AS DATE) AS day, sum(volume) AS daily FROM quotes
  WHERE asset_name IS NOT NULL AND ts IS NOT NULL AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))
  GROUP BY asset_name, day) GROUP BY asset_name)
SELECT base.asset_name, n, mean_price, stddev_price,
       CASE WHEN first_price IS NULL OR last_price IS NULL OR first_price = 0 THEN NULL
            ELSE (last_price - first_price) / first_price * 100 + 0.0 END AS return_pct,
       m.mean_daily_volume, c.corr
FROM base LEFT JOIN fl USING (asset_name) LEFT JOIN m USING (asset_name) LEFT JOIN c USING (asset_name)
