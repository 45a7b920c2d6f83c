-- Assets ranked by mean daily volume, most liquid first.
WITH m AS (
  SELECT asset_name, count(*) AS days, avg(daily) AS mean_daily_volume FROM (
    SELECT asset_name, CAST(timezone('UTC', ts) AS DATE) AS day, sum(volume) AS daily FROM quotes
    WHERE asset_name IS NOT NULL AND ts IS NOT NULL AND volume IS NOT NULL
      AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))
    GROUP BY asset_name, day) GROUP BY asset_name)
SELECT *, CAST(row_number() OVER (ORDER BY mean_daily_volume DESC, asset_name) AS INTEGER) AS position FROM m
