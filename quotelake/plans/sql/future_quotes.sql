-- Rows stamped after the run time 2027-01-01 06:00:00 UTC.
SELECT * FROM quotes WHERE ts > TIMESTAMPTZ '2027-01-01 06:00:00+00'
