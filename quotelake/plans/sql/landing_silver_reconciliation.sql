-- Items of each landing path's first listing against the rows that silver holds of it.
WITH l AS (SELECT path, CASE WHEN json_valid(content) AND json_type(content, '$.data') = 'ARRAY' THEN json_array_length(content, '$.data') ELSE 0 END AS items
           FROM landing_files QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at, file_id) = 1),
s AS (SELECT source_file AS path, seq, count(*) AS n FROM quotes GROUP BY ALL),
j AS (SELECT path, CAST(items AS BIGINT) AS items, seq, n, seq >= 0 AND seq < items AS known FROM l FULL JOIN s USING (path))
SELECT path, items, CAST(coalesce(sum(n), 0) AS BIGINT) AS loaded,
       coalesce(items, 0) - count(*) FILTER (known) AS missing,
       CAST(coalesce(sum(n), 0) AS BIGINT) - count(seq) AS repeated,
       count(seq) - count(*) FILTER (known) AS unexpected
FROM j GROUP BY path, items
