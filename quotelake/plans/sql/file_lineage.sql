-- Declared against loaded rows per landing file.
SELECT source_file, source_type, max(total_records) AS declared, count(*) AS loaded, max(total_records) = count(*) AS matches
FROM quotes GROUP BY source_file, source_type
