-- One intraday envelope per asset and collected day, from the run's latest ok response.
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
ok AS (SELECT rep.request_id, rep.asset_name, rep.as_of, p.fetched_at FROM rep JOIN price_payloads p USING (request_id)
       WHERE rep.status = 'ok'),
pick AS (SELECT * FROM ok QUALIFY row_number() OVER (PARTITION BY asset_name, as_of ORDER BY fetched_at DESC, request_id DESC) = 1),
items AS (SELECT y.request_id, y.day, y.seq, y.ts, y.price_usd FROM y
          WHERE ts >= timezone('UTC', CAST(day AS TIMESTAMP)) AND ts < timezone('UTC', CAST(day AS TIMESTAMP) + INTERVAL 1 DAY))
SELECT 'cripto/' || pick.asset_name || '_daily_' || strftime(i.day, '%Y-%m-%d') || '.json' AS path,
       pick.asset_name, i.day,
       strftime(timezone('UTC', pick.as_of), '%Y-%m-%d %H:%M:%S') AS extraction_date,
       'hourly-feed' AS source,
       strftime(i.day, '%Y-%m-%d') || ' 00:00:00 to ' || strftime(i.day, '%Y-%m-%d') || ' 23:59:59' AS time_interval,
       count(*) AS total_records,
       list({'timestamp': strftime(timezone('UTC', i.ts), '%Y-%m-%d %H:%M:%S'), 'price_usd': i.price_usd} ORDER BY i.seq) AS data
FROM pick JOIN items i USING (request_id)
GROUP BY pick.asset_name, i.day, pick.as_of
