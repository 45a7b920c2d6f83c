-- One-row global summary.
SELECT count(*) AS total_rows, count(DISTINCT asset_name) AS distinct_assets, min(p) AS min_price, max(p) AS max_price
FROM (SELECT asset_name, CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS p FROM quotes)
