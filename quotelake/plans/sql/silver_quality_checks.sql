-- The quality run as one long (check, subject, value) table, run time 2027-01-01 06:00:00 UTC.
SELECT * FROM (
  SELECT 'null_count', 'asset_name', CAST(count(*) FILTER (WHERE asset_name IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'ts', CAST(count(*) FILTER (WHERE ts IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'price_usd', CAST(count(*) FILTER (WHERE price_usd IS NULL OR (CAST(price_usd AS VARCHAR) IN ('nan', '-nan'))) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'volume', CAST(count(*) FILTER (WHERE volume IS NULL OR (CAST(volume AS VARCHAR) IN ('nan', '-nan'))) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'extraction_date', CAST(count(*) FILTER (WHERE extraction_date IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'source', CAST(count(*) FILTER (WHERE source IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'time_interval', CAST(count(*) FILTER (WHERE time_interval IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'total_records', CAST(count(*) FILTER (WHERE total_records IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'source_type', CAST(count(*) FILTER (WHERE source_type IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'source_file', CAST(count(*) FILTER (WHERE source_file IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'seq', CAST(count(*) FILTER (WHERE seq IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'null_count', 'batch_id', CAST(count(*) FILTER (WHERE batch_id IS NULL) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'duplicate_groups', '', CAST(count(*) AS DOUBLE) FROM (SELECT asset_name, ts, price_usd, volume, extraction_date, source, time_interval, total_records, source_type, source_file FROM quotes GROUP BY ALL HAVING count(*) > 1)
  UNION ALL SELECT 'negative_prices', '', CAST(count(*) FILTER (WHERE price_usd < 0 AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan'))) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'future_rows', '', CAST(count(*) FILTER (WHERE ts > TIMESTAMPTZ '2027-01-01 06:00:00+00') AS DOUBLE) FROM quotes
  UNION ALL SELECT 'rows_on_day', strftime(CAST(timezone('UTC', ts) AS DATE), '%Y-%m-%d'), CAST(count(*) AS DOUBLE) FROM quotes GROUP BY 2
  UNION ALL SELECT 'total_rows', '', CAST(count(*) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'distinct_assets', '', CAST(count(DISTINCT asset_name) AS DOUBLE) FROM quotes
  UNION ALL SELECT 'min_price', '', min(CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END) FROM quotes
  UNION ALL SELECT 'max_price', '', max(CASE WHEN (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE price_usd END) FROM quotes
) AS t("check", subject, value)
