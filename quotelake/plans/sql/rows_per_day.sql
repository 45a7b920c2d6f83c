-- Rows per UTC date.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS rows FROM quotes GROUP BY ALL
