-- History close against last intraday price per registered asset and day.
WITH lk AS (SELECT ticker AS stored, 'historico' AS feed, asset_name AS reg FROM asset_registry
            UNION ALL SELECT asset_name, 'intradiario', asset_name FROM asset_registry),
r AS (SELECT lk.reg AS asset_name, lk.feed, CAST(timezone('UTC', q.ts) AS DATE) AS day, q.ts, q.source_file, q.seq,
             CASE WHEN (CAST(q.price_usd AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE q.price_usd END AS price_usd
      FROM quotes q JOIN lk ON q.asset_name = lk.stored AND q.source_type = lk.feed WHERE q.ts IS NOT NULL),
d AS (SELECT asset_name, day,
        last(price_usd ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST) FILTER (WHERE feed = 'historico') AS history_close,
        last(price_usd ORDER BY ts, source_file, seq, price_usd ASC NULLS FIRST) FILTER (WHERE feed = 'intradiario') AS intraday_last,
        count(*) FILTER (WHERE feed = 'historico') AS nh, count(*) FILTER (WHERE feed = 'intradiario') AS ni
      FROM r GROUP BY asset_name, day)
SELECT asset_name, day, history_close, intraday_last,
       CASE WHEN history_close IS NULL OR intraday_last IS NULL OR history_close = 0 THEN NULL
            ELSE (intraday_last - history_close) / history_close * 100 + 0.0 END AS diff_pct
FROM d WHERE nh > 0 AND ni > 0
