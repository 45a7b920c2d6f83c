-- Clustering rewrites the rows without changing them.
SELECT * FROM quotes
