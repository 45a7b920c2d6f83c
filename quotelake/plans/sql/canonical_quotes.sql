-- History rows renamed from ticker to registered asset name.
SELECT coalesce(r.asset_name, q.asset_name) AS asset_name, q.ts, q.price_usd, q.volume, q.extraction_date,
       q.source, q.time_interval, q.total_records, q.source_type, q.source_file, q.seq, q.batch_id
FROM quotes q LEFT JOIN asset_registry r ON q.source_type = 'historico' AND q.asset_name = r.ticker
