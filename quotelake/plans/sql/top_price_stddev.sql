-- The asset with the largest sample standard deviation of price.
SELECT asset_name, stddev_price, CAST(position AS INTEGER) AS position FROM (
  SELECT asset_name, stddev_price, row_number() OVER (ORDER BY stddev_price DESC NULLS LAST, asset_name) AS position
  FROM (SELECT asset_name, stddev_samp(price_usd) AS stddev_price FROM quotes
        WHERE asset_name IS NOT NULL AND price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) GROUP BY asset_name))
WHERE position <= 1
