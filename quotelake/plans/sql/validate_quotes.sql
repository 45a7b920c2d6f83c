-- Every row with the names of the load rules it breaks.
SELECT *, list_filter([
    CASE WHEN price_usd IS NULL OR (CAST(price_usd AS VARCHAR) IN ('nan', '-nan')) OR price_usd < 0 THEN 'price_invalid' END,
    CASE WHEN ts IS NULL THEN 'timestamp_invalid' END,
    CASE WHEN asset_name IS NULL THEN 'asset_missing' END,
    CASE WHEN source IS NULL THEN 'source_missing' END], lambda x: x IS NOT NULL) AS failed_rules
FROM quotes
