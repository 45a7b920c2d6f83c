-- The five assets with a past window of 30 closes nearest in shape to each asset's latest one.
WITH points AS (
  SELECT asset_name, ts, price_usd, volume, row_number() OVER (PARTITION BY asset_name, ts ORDER BY extraction_date DESC NULLS LAST, o DESC,
         cid DESC NULLS LAST, batch_id DESC NULLS LAST, source_file DESC NULLS LAST, seq DESC NULLS LAST, price_usd ASC NULLS FIRST,
         source DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM (SELECT asset_name, ts, price_usd, volume, extraction_date, source, source_file, 0 AS o, NULL::BIGINT AS cid, batch_id, seq FROM quotes
        UNION ALL
        SELECT asset_name, ts, price_usd, volume, extraction_date, source, NULL, 1, correction_id, NULL, NULL FROM quote_corrections)
  WHERE asset_name IS NOT NULL AND ts IS NOT NULL),
names AS (
  SELECT ticker AS name, asset_name AS asset, 'historico' AS feed FROM asset_registry
  UNION SELECT asset_name, asset_name, 'intradiario' FROM asset_registry),
counted AS (
  SELECT asset, (ts AT TIME ZONE 'UTC')::DATE AS day, feed, ts, price_usd, CASE WHEN isfinite(volume) THEN volume END AS volume
  FROM points JOIN names ON name = asset_name
  WHERE rn = 1 AND ts <= TIMESTAMPTZ '2027-01-01 06:00:00+00' AND price_usd > 0 AND isfinite(price_usd)),
history AS (
  SELECT asset AS asset_name, day, arg_max(price_usd, (ts, price_usd)) AS close, sum(volume) AS volume, feed
  FROM counted c WHERE feed = (SELECT min(feed) FROM counted o WHERE o.asset = c.asset AND o.day = c.day)
  GROUP BY ALL),
windows AS (
  SELECT asset_name, day, close, first_value(day) OVER w AS first_day, list(ln(close)) OVER w AS logs, lead(day, 7) OVER o AS known_on,
         lead(close, 7) OVER o AS later, lead(day) OVER o IS NULL AS latest
  FROM history WINDOW o AS (PARTITION BY asset_name ORDER BY day), w AS (PARTITION BY asset_name ORDER BY day ROWS 29 PRECEDING)),
shapes AS (SELECT *, list_transform(logs, lambda x: x - list_avg(logs)) AS shape FROM windows WHERE len(logs) = 30),
pairs AS (
  SELECT a.asset_name, a.day, b.asset_name AS match_asset, b.day AS match_day, round(list_distance(a.shape, b.shape), 9) AS distance,
         (b.later / b.close - 1) * 100 AS next_return_pct
  FROM shapes a JOIN shapes b ON a.latest AND b.day < a.first_day AND b.known_on <= a.day),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY asset_name, match_asset ORDER BY distance, match_day DESC) = 1)
SELECT asset_name, day, row_number() OVER (PARTITION BY asset_name ORDER BY distance, match_asset) AS position, match_asset, match_day, distance, next_return_pct
FROM nearest QUALIFY position <= 5
