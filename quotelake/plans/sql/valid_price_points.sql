-- Typed points: usable epoch required, NULL prices kept.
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
          AND whole >= 0 AND whole <= 253402300799999)
SELECT request_id, asset_name, seq, ts, price_usd FROM pts
