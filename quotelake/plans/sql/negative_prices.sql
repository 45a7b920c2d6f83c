-- Rows with a price below zero.
SELECT * FROM quotes WHERE price_usd < 0 AND NOT (CAST(price_usd AS VARCHAR) IN ('nan', '-nan'))
