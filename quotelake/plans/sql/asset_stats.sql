-- Rows, priced rows, minimum, maximum and mean price per asset.
SELECT asset_name, count(*) AS n, count(p) AS n_prices, min(p) AS min_price, max(p) AS max_price, avg(p) AS mean_price
FROM (SELECT asset_name, CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS p FROM quotes WHERE asset_name IS NOT NULL) GROUP BY asset_name
