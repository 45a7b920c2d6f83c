-- (asset, instant) pairs present more than once.
SELECT asset_name, ts, count(*) AS count FROM quotes WHERE asset_name IS NOT NULL AND ts IS NOT NULL GROUP BY ALL HAVING count(*) > 1
