-- The asset with the highest mean volume per quote.
SELECT asset_name, mean_volume, CAST(position AS INTEGER) AS position FROM (
  SELECT asset_name, mean_volume, row_number() OVER (ORDER BY mean_volume DESC, asset_name) AS position
  FROM (SELECT asset_name, avg(volume) AS mean_volume FROM quotes
        WHERE asset_name IS NOT NULL AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan')) GROUP BY asset_name))
WHERE position <= 1
