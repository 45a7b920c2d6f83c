-- Days between the last day a landing file covers and its listing.
WITH f AS (SELECT * EXCLUDE (content), CASE WHEN json_valid(content) THEN content END AS content FROM landing_files),
i AS (SELECT file_id, unnest(json_extract_string(content, '$.data[*].timestamp')) AS stamp FROM f),
c AS (SELECT file_id, max(CAST(try_strptime(stamp, '%Y-%m-%d %H:%M:%S') AS DATE)) AS covered_day
      FROM i WHERE regexp_full_match(stamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') GROUP BY file_id)
SELECT file_id, path, feed, modified_at, covered_day,
       CAST(date_diff('day', covered_day, CAST(timezone('UTC', modified_at) AS DATE)) AS INT) AS delay_days
FROM f LEFT JOIN c USING (file_id)
