-- Complete bars from 2010-01-01 up to the run date 2027-01-01.
SELECT asset_name, ts, close AS price_usd FROM daily_bars
WHERE ts >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND asset_name IS NOT NULL AND ts IS NOT NULL
  AND open IS NOT NULL AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND high IS NOT NULL AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan'))
  AND low IS NOT NULL AND NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan'))
  AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))
