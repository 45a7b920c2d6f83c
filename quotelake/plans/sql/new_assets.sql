-- Intraday asset names missing from the registry.
SELECT asset_name, count(*) AS rows, min(ts) AS first_ts, min(batch_id) AS first_batch_id
FROM quotes q WHERE source_type = 'intradiario' AND asset_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM asset_registry r WHERE r.asset_name = q.asset_name)
GROUP BY asset_name
