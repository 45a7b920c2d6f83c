-- One history envelope per registered asset from its clean closes before 2027-01-01.
WITH c AS (SELECT asset_name, ts, close AS price_usd FROM daily_bars
WHERE ts >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND asset_name IS NOT NULL AND ts IS NOT NULL
  AND open IS NOT NULL AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND high IS NOT NULL AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan'))
  AND low IS NOT NULL AND NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan'))
  AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))),
r AS (SELECT c.asset_name, a.ticker, c.ts, c.price_usd FROM c JOIN asset_registry a USING (asset_name))
SELECT 'historico/' || asset_name || '_historico.json' AS path, asset_name, ticker,
       '2027-01-01 06:00:00' AS extraction_date, 'daily-feed' AS source, count(*) AS total_records,
       list({'timestamp': strftime(timezone('UTC', ts), '%Y-%m-%d %H:%M:%S'), 'price_usd': price_usd} ORDER BY ts, price_usd) AS data
FROM r GROUP BY asset_name, ticker
