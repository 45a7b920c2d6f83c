-- Latest extraction per (asset, instant) over quotes and corrections.
WITH c AS (
  SELECT asset_name, ts, price_usd, volume, extraction_date, source, source_file, 'quote' AS origin,
         0 AS o, NULL::BIGINT AS cid, batch_id, source_file AS f, seq
  FROM quotes WHERE asset_name IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT asset_name, ts, price_usd, volume, extraction_date, source, source_file, 'correction',
         1, correction_id, NULL, NULL, NULL
  FROM quote_corrections WHERE asset_name IS NOT NULL AND ts IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY asset_name, ts ORDER BY extraction_date DESC NULLS LAST, o DESC,
        cid DESC NULLS LAST, batch_id DESC NULLS LAST, f DESC NULLS LAST, seq DESC NULLS LAST, price_usd ASC NULLS FIRST,
        source DESC NULLS LAST, volume DESC NULLS LAST) AS rn FROM c)
SELECT asset_name, ts, price_usd, volume, extraction_date, source, source_file, origin FROM r WHERE rn = 1
