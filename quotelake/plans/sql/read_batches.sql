-- Rows of ingestion batches 100 to 199.
SELECT * FROM quotes WHERE batch_id > 99 AND batch_id <= 199
