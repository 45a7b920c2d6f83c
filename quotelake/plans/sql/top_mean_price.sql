-- The asset with the highest mean price.
SELECT asset_name, mean_price, CAST(position AS INTEGER) AS position FROM (
  SELECT asset_name, mean_price, row_number() OVER (ORDER BY mean_price DESC, asset_name) AS position
  FROM (SELECT asset_name, avg(price_usd) AS mean_price FROM quotes
        WHERE asset_name IS NOT NULL AND price_usd IS NOT NULL AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) GROUP BY asset_name))
WHERE position <= 1
