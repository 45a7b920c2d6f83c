-- Bars of registered assets with their ticker.
SELECT b.asset_name, b.ts, b.open, b.high, b.low, b.close, b.volume, r.ticker FROM daily_bars b JOIN asset_registry r USING (asset_name)
