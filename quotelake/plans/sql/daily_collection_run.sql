-- The collection run for 2027-01-01 06:00:00 UTC: history backfill and intraday outcome per registered asset.
WITH p AS (
  SELECT request_id, asset_name, as_of, json_extract(body, '$.prices[*]') AS arr
  FROM price_payloads
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.prices') = 'ARRAY'),
e AS (SELECT request_id, asset_name, as_of, generate_subscripts(arr, 1) - 1 AS seq, unnest(arr) AS elem FROM p),
t AS (SELECT request_id, asset_name, as_of, seq,
             CASE WHEN json_type(elem) = 'ARRAY' THEN json_array_length(elem) END AS n_values,
             CASE WHEN json_type(elem) = 'ARRAY' THEN json_extract_string(elem, '$[0]') END AS epoch_text,
             CASE WHEN json_type(elem) = 'ARRAY' THEN json_extract_string(elem, '$[1]') END AS price_text
      FROM e),
v AS (SELECT *, TRY_CAST(regexp_extract(epoch_text, '^([+-]?[0-9]+)', 1) AS DECIMAL(38,0)) AS whole FROM t),
pts AS (SELECT request_id, asset_name, as_of, CAST(seq AS BIGINT) AS seq,
               timezone('UTC', epoch_ms(CAST(whole AS BIGINT))) AS ts,
               CASE WHEN regexp_matches(price_text, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                    THEN TRY_CAST(price_text AS DOUBLE) END AS price_usd
        FROM v
        WHERE n_values >= 2 AND regexp_matches(epoch_text, '^[+-]?[0-9]+(\.[0-9]+)?$')
          AND whole >= 0 AND whole <= 253402300799999),
y AS (SELECT *, CAST(timezone('UTC', as_of) AS DATE) - 1 AS day FROM pts),
rc AS (SELECT request_id, count(*) AS n FROM t GROUP BY request_id),
vc AS (SELECT request_id, count(*) AS n FROM pts GROUP BY request_id),
kc AS (SELECT request_id, count(*) AS n FROM y
       WHERE ts >= timezone('UTC', CAST(day AS TIMESTAMP)) AND ts < timezone('UTC', CAST(day AS TIMESTAMP) + INTERVAL 1 DAY)
       GROUP BY request_id),
rep AS (SELECT r.request_id, r.asset_name, r.as_of,
       coalesce(rc.n, 0) AS received, coalesce(rc.n, 0) - coalesce(vc.n, 0) AS rejected, coalesce(kc.n, 0) AS kept,
       CASE WHEN r.http_status <> 200 OR r.body IS NULL OR NOT json_valid(r.body) THEN 'malformed'
            WHEN coalesce(kc.n, 0) = 0 THEN 'empty' ELSE 'ok' END AS status
FROM price_payloads r LEFT JOIN rc USING (request_id) LEFT JOIN vc USING (request_id) LEFT JOIN kc USING (request_id)),
run AS (SELECT rep.*, p.fetched_at FROM rep JOIN price_payloads p USING (request_id)
        WHERE p.as_of = TIMESTAMPTZ '2027-01-01 06:00:00+00'
        QUALIFY row_number() OVER (PARTITION BY rep.asset_name ORDER BY rep.status = 'ok' DESC, p.fetched_at DESC, rep.request_id DESC) = 1),
present AS (SELECT DISTINCT a.asset_name FROM asset_registry a JOIN landing_files l
            ON l.feed = 'history' AND l.modified_at <= TIMESTAMPTZ '2027-01-01 06:00:00+00'
           AND suffix(l.path, '/historico/' || a.asset_name || '_historico.json')),
bars AS (SELECT asset_name, ts, close AS price_usd FROM daily_bars
WHERE ts >= TIMESTAMPTZ '2010-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2027-01-01 00:00:00+00'
  AND asset_name IS NOT NULL AND ts IS NOT NULL
  AND open IS NOT NULL AND NOT (CAST(open AS VARCHAR) IN ('nan', '-nan')) AND high IS NOT NULL AND NOT (CAST(high AS VARCHAR) IN ('nan', '-nan'))
  AND low IS NOT NULL AND NOT (CAST(low AS VARCHAR) IN ('nan', '-nan')) AND close IS NOT NULL AND NOT (CAST(close AS VARCHAR) IN ('nan', '-nan'))
  AND volume IS NOT NULL AND NOT (CAST(volume AS VARCHAR) IN ('nan', '-nan'))),
nb AS (SELECT asset_name, count(*) AS n FROM bars GROUP BY asset_name)
SELECT a.asset_name, a.ticker,
       CASE WHEN pr.asset_name IS NOT NULL THEN 'present' WHEN nb.n IS NOT NULL THEN 'written' ELSE 'no_data' END AS history_status,
       CASE WHEN pr.asset_name IS NULL THEN nb.n END AS history_records,
       coalesce(run.status, 'missing') AS intraday_status,
       run.kept AS intraday_records
FROM asset_registry a
LEFT JOIN present pr USING (asset_name)
LEFT JOIN nb USING (asset_name)
LEFT JOIN run USING (asset_name)
