-- Days without rows since each asset first appeared, up to 2026-12-31.
WITH d AS (SELECT DISTINCT asset_name, CAST(timezone('UTC', ts) AS DATE) AS day FROM quotes
           WHERE asset_name IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT asset_name, min(day) AS first FROM d GROUP BY asset_name HAVING min(day) <= DATE '2026-12-31'),
cal AS (SELECT asset_name, CAST(unnest(generate_series(CAST(first AS TIMESTAMP), TIMESTAMP '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS day FROM f)
SELECT asset_name, day FROM cal ANTI JOIN d USING (asset_name, day)
