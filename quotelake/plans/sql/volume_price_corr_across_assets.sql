-- Correlation of per-asset mean volume and mean price.
SELECT count(*) AS n_assets,
       covar_samp(mv, mp) / nullif(stddev_samp(mv) * stddev_samp(mp), 0) AS corr
FROM (SELECT asset_name, avg(volume) AS mv, avg(price_usd) AS mp FROM quotes
      WHERE asset_name IS NOT NULL AND price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')) GROUP BY asset_name)
