-- Unknown fields per feed and level, with the documents and objects containing them.
WITH s AS (SELECT file_id, feed, content FROM landing_files WHERE json_valid(content)),
fields AS (
  SELECT file_id, feed, 'top' AS level, unnest(json_keys(content)) AS field FROM s
  WHERE json_type(content) = 'OBJECT'
  UNION ALL
  SELECT file_id, feed, 'metadata', unnest(json_keys(content, '$.metadata')) FROM s
  WHERE json_type(content, '$.metadata') = 'OBJECT'
  UNION ALL
  SELECT file_id, feed, 'item', unnest(json_keys(item)) FROM (
    SELECT file_id, feed, unnest(json_extract(content, '$.data[*]')) AS item FROM s
    WHERE json_type(content, '$.data') = 'ARRAY')
  WHERE json_type(item) = 'OBJECT'),
unknown AS (
  SELECT * FROM fields
  WHERE (level = 'top' AND field NOT IN ('metadata', 'data'))
     OR (level = 'item' AND field NOT IN ('timestamp', 'price_usd'))
     OR (level = 'metadata' AND feed = 'history'
         AND field NOT IN ('extraction_date', 'source', 'asset_name', 'ticker', 'total_records'))
     OR (level = 'metadata' AND feed <> 'history'
         AND field NOT IN ('extraction_date', 'source', 'asset_name', 'time_interval', 'total_records')))
SELECT feed, level, field, count(DISTINCT file_id) AS documents, count(*) AS occurrences
FROM unknown GROUP BY feed, level, field
