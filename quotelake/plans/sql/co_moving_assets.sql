-- Correlation of the daily changes of each pair of assets with at least 30 shared days.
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
changes AS (
  SELECT a.asset_name, a.day, ln(a.close) - ln(b.close) AS change
  FROM history a JOIN history b ON a.asset_name = b.asset_name AND b.day = a.day - 1)
SELECT a.asset_name AS asset_a, b.asset_name AS asset_b, count(*) AS days,
       CASE WHEN least(max(a.change) - min(a.change), max(b.change) - min(b.change)) > 1e-12 THEN corr(a.change, b.change) END AS corr
FROM changes a JOIN changes b ON a.day = b.day AND a.asset_name < b.asset_name
GROUP BY ALL HAVING count(*) >= 30
