-- The UTC hours without quotes of each intraday asset-day that lacks some.
WITH d AS (SELECT asset_name, CAST(timezone('UTC', ts) AS DATE) AS day,
                  list(DISTINCT CAST(extract('hour' FROM timezone('UTC', ts)) AS INT)) AS seen
           FROM quotes WHERE source_type = 'intradiario' AND asset_name IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT asset_name, day, list_filter(CAST(range(24) AS INT[]), lambda h: NOT list_contains(seen, h)) AS hours
FROM d WHERE len(seen) < 24
