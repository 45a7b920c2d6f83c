-- One row per element of each successful response's prices list, entries as text.
WITH p AS (
  SELECT request_id, asset_name, json_extract(body, '$.prices[*]') AS arr
  FROM price_payloads
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body, '$.prices') = 'ARRAY'),
e AS (SELECT request_id, asset_name, generate_subscripts(arr, 1) - 1 AS seq, unnest(arr) AS elem FROM p)
SELECT request_id, asset_name, CAST(seq AS BIGINT) AS seq,
       CASE WHEN json_type(elem) = 'ARRAY' THEN CAST(json_array_length(elem) AS INTEGER) END AS n_values,
       CASE WHEN json_type(elem) = 'ARRAY' THEN json_extract_string(elem, '$[0]') END AS epoch_text,
       CASE WHEN json_type(elem) = 'ARRAY' THEN json_extract_string(elem, '$[1]') END AS price_text
FROM e
