-- Volatility of each asset's row-to-row changes.
WITH pts AS (SELECT asset_name, ts, source_file, seq, CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END AS price_usd FROM quotes WHERE asset_name IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT *, last_value(price_usd IGNORE NULLS) OVER (PARTITION BY asset_name ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled FROM pts),
g AS (SELECT *, lag(filled) OVER (PARTITION BY asset_name ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST) AS prev FROM f),
chg AS (SELECT asset_name, ts, source_file, seq, price_usd,
        CASE WHEN filled IS NULL OR prev IS NULL OR prev = 0 THEN NULL ELSE (filled / prev - 1) * 100 + 0.0 END AS pct_change
        FROM g),
d AS (SELECT * FROM chg WHERE asset_name IS NOT NULL AND ts IS NOT NULL AND price_usd IS NOT NULL AND pct_change IS NOT NULL)
SELECT asset_name, count(*) AS n_changes, avg(pct_change) AS mean_change, stddev_samp(pct_change) AS stddev_change
FROM d GROUP BY asset_name
