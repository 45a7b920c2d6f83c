-- Rows repeated on all but the bookkeeping columns.
SELECT asset_name, ts, price_usd, volume, extraction_date, source, time_interval, total_records, source_type, source_file, count(*) AS count FROM quotes GROUP BY ALL HAVING count(*) > 1
