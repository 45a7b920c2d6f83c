-- Pearson correlation of volume and price within each asset.
SELECT asset_name, count(*) FILTER (WHERE price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))) AS n_pairs,
       covar_samp(volume, price_usd) FILTER (WHERE price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')))
       / nullif(stddev_samp(volume) FILTER (WHERE price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))) * stddev_samp(price_usd) FILTER (WHERE price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))), 0) AS corr
FROM quotes WHERE asset_name IS NOT NULL GROUP BY asset_name
