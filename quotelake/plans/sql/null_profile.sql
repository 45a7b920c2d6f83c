-- Missing values per column, NaN included for floats.
SELECT
  count(*) FILTER (WHERE asset_name IS NULL) AS asset_name,
  count(*) FILTER (WHERE ts IS NULL) AS ts,
  count(*) FILTER (WHERE price_usd IS NULL OR (CAST(price_usd AS VARCHAR) IN ('nan', '-nan'))) AS price_usd,
  count(*) FILTER (WHERE volume IS NULL OR (CAST(volume AS VARCHAR) IN ('nan', '-nan'))) AS volume,
  count(*) FILTER (WHERE extraction_date IS NULL) AS extraction_date,
  count(*) FILTER (WHERE source IS NULL) AS source,
  count(*) FILTER (WHERE time_interval IS NULL) AS time_interval,
  count(*) FILTER (WHERE total_records IS NULL) AS total_records,
  count(*) FILTER (WHERE source_type IS NULL) AS source_type,
  count(*) FILTER (WHERE source_file IS NULL) AS source_file,
  count(*) FILTER (WHERE seq IS NULL) AS seq,
  count(*) FILTER (WHERE batch_id IS NULL) AS batch_id
FROM quotes
