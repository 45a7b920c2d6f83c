-- Registered assets without a history document listed by 2027-01-01 06:00:00 UTC.
SELECT asset_name, ticker FROM asset_registry r
WHERE NOT EXISTS (SELECT 1 FROM landing_files l WHERE l.feed = 'history'
                  AND l.modified_at <= TIMESTAMPTZ '2027-01-01 06:00:00+00'
                  AND suffix(l.path, '/historico/' || r.asset_name || '_historico.json'))
